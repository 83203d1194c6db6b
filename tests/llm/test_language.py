"""Tests for language identification on synthetic languages, and Viterbi against brute force."""

from itertools import pairwise, product

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.texts import SYLLABLES, documents, generate_text
from tillroll.llm.arrays import offsets
from tillroll.llm.language import (
    viterbi_decode,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, name), name) for name in SYLLABLES for n in range(10)
    ]
    rows += [
        (None, None, "soft"),
        (1, "123", "letterless"),
        (2, generate_text(2), None),
    ]
    return fit_language_model(documents(spark, rows, LABELLED_SCHEMA))


@pytest.mark.parametrize("penalty", [0.0, 0.7, 3.0])
def test_viterbi_finds_optimal_path(penalty):
    bounds = offsets([3, 0, 7, 1, 6, 7, 0])
    scores = np.random.default_rng(3).normal(size=(3, bounds[-1]))
    run_starts, states = viterbi_decode(scores, bounds, penalty)
    decoded = np.repeat(states, np.diff([*run_starts, bounds[-1]]))
    for start, end in pairwise(bounds):
        path_scores = {
            path: scores[path, range(start, end)].sum()
            - penalty * np.count_nonzero(np.diff(path))
            for path in product(range(3), repeat=end - start)
        }
        assert tuple(decoded[start:end]) == max(path_scores, key=path_scores.get)


def test_held_out_texts_are_identified(model):
    assert model.languages == ["soft", "eastern", "hard"]
    for name in SYLLABLES:
        predictions = model.predict(
            [generate_text(seed, 5, name).title() for seed in range(100, 130)]
        )
        assert all(lang == name and score > 0.95 for lang, score, _ in predictions)


def test_mixed_text_is_labelled_in_spans(model):
    parts = {
        name: generate_text(50, n, name)
        for name, n in (("soft", 8), ("hard", 30), ("eastern", 1))
    }
    text = "\U0001f600 " + ", 12 ".join(parts.values()) + "!"
    ((lang, score, spans),) = model.predict([text])
    assert [(name, text[start:end]) for start, end, name in spans] == list(
        parts.items()
    )
    letter_fraction = sum(map(str.isalpha, parts["hard"])) / sum(map(str.isalpha, text))
    assert lang == "hard" and score == pytest.approx(letter_fraction, abs=0.01)


def test_switch_penalty_suppresses_span_for_single_foreign_word(model):
    text = f"{generate_text(1, 9)} {generate_text(2, 1, 'hard')} {generate_text(3, 9)}"
    assert len(model.predict([text])[0][2]) == 1
    assert len(model.predict([text], switch_penalty=0.5)[0][2]) == 3


def test_repeated_phrase_gets_span_without_dominating_prediction(model):
    repeated_phrase = f" {generate_text(2, 2, 'hard')}." * 300
    text = generate_text(1, 40) + repeated_phrase
    phrase_pred, mixed_pred, duplicate_pred = model.predict(
        [repeated_phrase, text, text]
    )
    assert phrase_pred[0] == "hard" and mixed_pred == duplicate_pred
    lang, score, spans = mixed_pred
    assert lang == "soft" and score > 0.8
    assert spans[-1] == (len(generate_text(1, 40)) + 1, len(text) - 1, "hard")


def test_script_determines_candidate_languages(model):
    unseen_letters, unknown_script, no_letters = model.predict(
        ["фэъ", "αβγ δεζ", "\N{COMBINING ACUTE ACCENT} 42"]
    )
    assert (unseen_letters[:2], unknown_script[:2], no_letters) == (
        ("eastern", 1.0),
        ("soft", 0.0),
        ("und", 0.0, []),
    )


def test_edge_case_rows_without_letters_are_undetermined_and_dropped(
    model, odd_documents, odd_rows
):
    predictions_df = identify_languages(odd_documents, model).select(
        "doc_id", "lang_pred", "row"
    )
    expected = [
        (n, "soft" if (text or "").strip() else "und", "row") for n, text in odd_rows
    ]
    assert_same_rows(predictions_df.collect(), expected)
    rows_with_letters = [
        row for row in odd_documents.collect() if (row.text or "").strip()
    ]
    assert_same_rows(
        filter_by_language_score(odd_documents, model).collect(), rows_with_letters
    )


def test_untrained_model_predicts_undetermined_and_keeps_rows_with_letters(spark):
    untrained_model = fit_language_model(documents(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, [(1, "words"), (2, "42")])
    assert {
        row.lang_pred for row in identify_languages(docs, untrained_model).collect()
    } == {"und"}
    assert filter_by_language_score(docs, untrained_model).collect() == [(1, "words")]


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(
            documents(spark, [(n, "a", str(n)) for n in range(300)], LABELLED_SCHEMA)
        )
