"""Tests for PII detection and redaction. All names, numbers, addresses and keys are synthetic."""

import time
from collections import Counter

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import documents, generate_text
from tillroll.llm import pii
from tillroll.llm.pii_labelers import LABELERS
from tillroll.llm.pii_spans import find_spans

TEXT_FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "-",
    "_",
    " ",
    "\n",
    "+",
    "(",
    "1",
    "25",
    "256",
    "007.",
]
TEXT_FRAGMENTS += ["1.2.", "é", "4111", "1111", "4111111111111111"]

PII_EXAMPLES = [
    ("email", "mail {} today", "ann.lee@shop.example.com"),
    ("email", "write to {} soon", "ann [at] example [dot] org"),
    ("ip", "\U0001f600 from {} at noon", "192.0.2.255"),
    ("ip", "from {} at noon", "2001:db8::8a2e:370:7334"),
    ("card", "paid with {}.", "4111 1111 1111 1111"),
    ("card", "paid with {}.", "378282246310005"),
    ("phone", "ring {} now", "+1 (309) 555-0141"),
    ("phone", "ring {} now", "(309) 555-0141"),
    ("phone", "my mobile is {}", "3095550141"),
    ("national_id", "it reads {} here", "123-45-6789"),
    ("iban", "pay into {}, please", "GB82 WEST 1234 5698 7654 32"),
    ("secret", 'token = "{}"', "0123456789abcdef0123456789abcdef"),
    ("birth_date", "she was born on {} in town", "03/04/1985"),
    ("address", "the house at {} is red", "12 Old Mill Road"),
    ("name", "Dear {}, hello", "Anna Smith"),
    ("name", "ask Dr. {} about it", "Quillfeather"),
]
NON_PII_EXAMPLES = [
    "the order 3095550141 has shipped",
    "it has 4111111111111112 grains and 256.1.1.1 stars",
    "see commit 0123456789abcdef0123456789abcdef01234567",
    "we met on 03/04/2021 at 12:30:45:10 in New York",
    "under the General Public License, with 12 Angry Jurors",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@example("a@b.c_d@e.f @b.c@d.e 1.2.3.4.5.6.7.8 300.1.1.1.1 0001.2.3.4 +1 234 567 8")
def test_certain_spans_are_the_valid_leftmost_matches(text):
    actual = [span[:3] for span in find_spans(text) if span.certain]
    assert sorted(actual) == sorted(brute_force.find_certain_spans(text))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1", "+(", "Aa", "a:", "a1-"]
)
def test_long_repetitive_input_avoids_quadratic_runtime(unit):
    start_time = time.process_time()
    find_spans(f"1.1.1.{unit * 100_000} @a.b")
    assert time.process_time() - start_time < 5


def test_classifier_detects_pii_without_false_positives(spark):
    texts = [
        template.format(value) for _, template, value in PII_EXAMPLES
    ] + NON_PII_EXAMPLES
    rows = sorted(pii.find_personal_data(documents(spark, enumerate(texts))).collect())
    actual = [
        [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    ]
    assert actual == [[(kind, value)] for kind, _, value in PII_EXAMPLES] + [[]] * len(
        NON_PII_EXAMPLES
    )


def test_estimates_labeler_reliability_without_ground_truth():
    rng = np.random.default_rng(1)
    reliability = np.linspace(0.6, 0.95, len(LABELERS))
    true_labels = np.where(rng.random((30_000, 1)) < 0.4, 1, -1)
    votes = np.where(
        rng.random((len(true_labels), len(LABELERS))) < reliability,
        true_labels,
        -true_labels,
    )
    votes *= rng.random(votes.shape) < 0.7
    pattern_counts = Counter(map(tuple, votes.tolist()))
    model = pii.estimate_reliability(
        [(0, False, *item) for item in pattern_counts.items()]
    )
    assert model.reliability == pytest.approx(reliability, abs=0.02)
    assert model.share[0] == pytest.approx(0.4, abs=0.02)


def test_classifier_uses_features_when_all_labelers_abstain():
    def make_example(vote, *features):
        return pii.Example(0, False, (vote,) + (0,) * (len(LABELERS) - 1), features)

    examples = [
        make_example(vote, 1 + vote, 10 + n) for vote in (1, -1) for n in range(50)
    ]
    model = pii.train_weights(pii.estimate_reliability([]), examples)
    held_out = map(np.array, zip(make_example(0, 2, 999), make_example(0, 0, 999)))
    positive_score, negative_score = model.probabilities(*held_out)
    assert positive_score > 0.8 and negative_score < 0.2


def test_overlapping_spans_are_redacted_together(spark):
    texts = "é a@1.2.3.4 or +1 309 555 0141.", generate_text(1, 50_000) + " a@b.c"
    docs = documents(spark, enumerate(texts, start=1))
    first, second = sorted(pii.redact(pii.find_personal_data(docs)).collect())
    assert first == (1, "é [EMAIL] or [PHONE].") and second.text.endswith(" [EMAIL]")


def test_edge_case_rows_pass_through_without_spans(odd_documents):
    result_df = pii.find_personal_data(odd_documents)
    assert all(row.spans == [] for row in result_df.collect())
    assert_same_rows(
        result_df.drop("spans").collect(), odd_documents.drop("spans").collect()
    )
