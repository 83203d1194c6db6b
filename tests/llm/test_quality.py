"""Tests for quality metrics, filter rules and cascade ordering."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import documents, generate_text, words
from tillroll.llm import quality
from tillroll.llm.quality import METRICS, RULES, Step, Text

TEXT_FRAGMENTS = [
    "a ",
    "b ",
    "a b c d ",
    "\n",
    "\r",
    "\v",
    "\x1c",
    "\xa0",
    "#",
    "<é>",
    "\U0001f600",
]
# Deliberately corrupted texts, keyed by the rule that rejects them.
REJECTED_TEXT_BY_RULE = {
    quality.too_few_words: generate_text(1, 19),
    quality.repeated_passages: f"{generate_text(1, 8)} {generate_text(2, 37)} {generate_text(1, 8)}",
    quality.repeated_lines: generate_text(1) + "\nhome" * 4,
    quality.stuttering: " ".join(f"{word} {word}" for word in words(1, 30)),
    quality.odd_word_length: " ".join(word * 2 for word in words(1, 30)),
    quality.many_symbols: generate_text(1).replace(" ", "# ", 7),
    quality.few_words_with_letters: generate_text(1, 40)
    + "".join(f" {n}." for n in range(18)),
    quality.mostly_digits: " ".join(f"x{n}" for n in range(100, 130)),
    quality.mostly_capitals: generate_text(1).upper(),
    quality.mostly_bullets: "\n".join(f"• {generate_text(n, 9)}" for n in range(3)),
    quality.many_cut_off_lines: "\n".join(f"{generate_text(n, 9)}…" for n in range(3)),
    quality.placeholder_text: f"{generate_text(1)} Lorem ipsum",
}


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_metrics_match_brute_force(text):
    metrics = Text(text.encode())
    assert tuple(
        getattr(metrics, name) for name in METRICS
    ) == brute_force.compute_quality_metrics(text)


@pytest.mark.parametrize("rule", RULES)
def test_corrupted_text_triggers_only_its_target_rule(rule):
    assert [
        candidate
        for candidate in RULES
        if candidate(Text(REJECTED_TEXT_BY_RULE[rule].encode()))
    ] == [rule]


def test_texts_exactly_on_a_threshold_pass():
    for text in (
        generate_text(1, 20),
        f"{generate_text(1, 9)} {generate_text(2, 42)} {generate_text(1, 9)}",
    ):
        assert not any(rule(Text(text.encode())) for rule in RULES)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rejected = np.array(
        [[1, 1, 1, 0], [1, 1, 1, 0], [1, 0, 0, 1], [1, 0, 0, 0], [0] * 4], bool
    )
    seconds = np.tile([100.0, 1.0, 1.1, 2.0], (5, 1))
    steps = quality.order_rules(
        ["slow", "cheap", "redundant", "narrow"], seconds, rejected
    )
    assert [step.rule for step in steps] == ["cheap", "narrow", "slow", "redundant"]
    assert steps[0] == Step("cheap", 1.0, 0.4)


def test_cascade_is_planned_from_sample_and_results_are_order_independent(spark):
    texts = [
        *REJECTED_TEXT_BY_RULE.values(),
        *[generate_text(n).upper() for n in range(60)],
        generate_text(1),
        generate_text(2),
    ]
    df = documents(spark, enumerate(texts))
    cascade = quality.plan_cascade(df, sample_size=40)
    assert cascade[0].rule is quality.mostly_capitals and cascade[0].selectivity > 0.6
    for steps in cascade, cascade[::-1]:
        accepted_rows = quality.filter_by_quality(df, steps).collect()
        assert [row.text for row in sorted(accepted_rows)] == texts[-2:]


def test_cascade_short_circuits_on_first_rejection(spark):
    cascade = [Step(quality.too_few_words, 0, 0), Step(lambda text: 1 / 0, 0, 0)]
    row = quality.assess_quality(documents(spark, [(1, "short")]), cascade).first()
    assert (row.kept, row.rejected_by) == (False, "too_few_words")


def test_metrics_cover_full_text_of_edge_case_rows(odd_documents, odd_rows):
    assessed_df = quality.assess_quality(odd_documents)
    expected_metrics = [
        (doc_id, *brute_force.compute_quality_metrics(text))
        for doc_id, text in odd_rows
    ]
    assert_same_rows(
        assessed_df.select(
            "doc_id", *METRICS, "base_failed", "kept", "`a.b`"
        ).collect(),
        [(*row, row[1] < 20, row[1] >= 20, "a.b") for row in expected_metrics],
    )
