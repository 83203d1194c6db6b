"""Word-level language identification, with span labels for mixed-language texts.

A word's script determines its candidate languages, which are scored by naive Bayes on character
n-grams. The Viterbi algorithm then finds the best sequence of languages for each text, with a
penalty for every language switch.
"""

from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, get, lit

from tillroll.functions.columns import deterministic_uniform
from tillroll.llm import corpus
from tillroll.llm.arrays import groups, offsets, concat_ranges, slice_by_weight
from tillroll.llm.scripts import FEATURE_BITS, SCRIPTS, Words, build_alphabet

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 3_000
# Limits the size of the model sent to every task; each language adds half a megabyte of weights.
MAX_LANGUAGES = 256
# Caps one word's evidence against a language, in nats, so a single outlier can't cause a switch.
MAX_WORD_EVIDENCE = 5.0
SWITCH_PENALTY = 10.0
# A phrase of this many words counts once per text, so repeated lines can't dominate the prediction.
PHRASE_WORDS = 3
# A language is a candidate for any script that makes up at least this share of its letters.
MIN_SCRIPT_SHARE = 0.01
MIN_SCORE = 0.3

_FEATURES = 1 << FEATURE_BITS
_SMOOTHING = 0.01
_EXCLUDED_SCORE = -1e4
# Limits the number of cells (characters times languages) scored at once.
_LATTICE_CELLS = 16 << 20
_PREDICTION_TYPE = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language n-gram log ``weights`` and a mask of the scripts each uses (``writes``)."""

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray
    alphabet: np.ndarray

    def predict(
        self, texts: list[str], switch_penalty: float = SWITCH_PENALTY
    ) -> list[tuple]:
        """Return the language, score and spans of each text. See ``identify_languages``."""
        words = Words(texts, self.alphabet)
        if not self.languages or not len(words.entries):
            return [(UNDETERMINED, 0.0, [])] * len(texts)
        scores = self._score_vocabulary(words).take(words.entries, axis=1)
        run_starts, states = viterbi_decode(scores, words.text_bounds, switch_penalty)

        evidence = np.add.reduceat(scores, run_starts, axis=1)
        odds = np.exp(evidence - evidence.max(axis=0))
        confidence = odds[states, np.arange(len(states))] / odds.sum(axis=0)
        deduped_letters = words.letters[words.entries] * words.ends_new_phrase(
            PHRASE_WORDS
        )
        known_letters = (
            deduped_letters * self.writes.any(axis=0)[words.scripts][words.entries]
        )
        text_indices = np.searchsorted(words.text_bounds, run_starts, "right") - 1
        support = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            support,
            (text_indices, states),
            confidence * np.add.reduceat(known_letters, run_starts),
        )
        letter_counts = np.diff(offsets(deduped_letters)[words.text_bounds])

        starts = words.starts[run_starts]
        ends = words.ends[np.append(run_starts[1:], 0) - 1]
        spans = list(
            zip(starts.tolist(), ends.tolist(), [self.languages[i] for i in states])
        )
        span_bounds = pairwise(np.searchsorted(run_starts, words.text_bounds))
        return [
            (
                (
                    self.languages[language_id],
                    min(max_support / n_letters, 1.0),
                    spans[start:end],
                )
                if n_letters
                else (UNDETERMINED, 0.0, [])
            )
            for language_id, max_support, n_letters, (start, end) in zip(
                support.argmax(axis=1), support.max(axis=1), letter_counts, span_bounds
            )
        ]

    def _score_vocabulary(self, words: Words) -> np.ndarray:
        """Return log odds relative to each word's best language. Unknown scripts favour none."""
        ngrams = words.ngrams()
        scores = words.sum_by_entry(
            sum(self.weights.take(features, axis=1) for features in ngrams)
        )
        is_candidate = (self.writes | ~self.writes.any(axis=0))[:, words.scripts]
        # Average over the n-gram lengths, since they all cover the same characters.
        scores = np.where(is_candidate, scores / len(ngrams), -np.inf)
        scores = np.maximum(scores - scores.max(axis=0), -MAX_WORD_EVIDENCE)
        return np.where(is_candidate, scores, _EXCLUDED_SCORE)


def viterbi_decode(
    scores: np.ndarray, bounds: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a batch of sequences and return the start index and state of each same-state run.

    ``scores`` has a row per state and a column per item; ``bounds`` holds the sequence offsets.
    Columns are reordered by time step, longest sequence first, so that one contiguous slice covers
    a step of all active sequences.
    """
    lengths = np.diff(bounds)
    n_items = scores.shape[1]
    step = concat_ranges(np.zeros_like(lengths), lengths)
    step_bounds = offsets(np.bincount(step))
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    item_to_column = step_bounds[step] + np.repeat(rank, lengths)
    column_to_item = np.empty_like(item_to_column)
    column_to_item[item_to_column] = np.arange(n_items)

    path_scores = scores.take(column_to_item, axis=1).astype(np.float64)
    step_offsets = step_bounds.tolist()
    for prev_start, start, end in zip(step_offsets, step_offsets[1:], step_offsets[2:]):
        prev_scores = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            prev_scores, np.maximum.reduce(prev_scores) - penalty
        )
    path_scores = path_scores.take(item_to_column, axis=1)

    is_switch = np.ones(path_scores.shape, bool)
    is_switch[:, 1:] = (path_scores < path_scores.max(axis=0) - penalty)[:, :-1]
    first = bounds[:-1][lengths > 0]
    last = bounds[1:][lengths > 0] - 1
    is_switch[:, first] = True
    switches = np.flatnonzero(is_switch)
    state_by_start = np.full(n_items, -1)
    while len(last):
        state = path_scores[:, last].argmax(axis=0)
        run_start = (
            switches[np.searchsorted(switches, state * n_items + last, "right") - 1]
            % n_items
        )
        state_by_start[run_start] = state
        first, last = first[run_start > first], run_start[run_start > first] - 1
    run_starts = np.flatnonzero(state_by_start >= 0)
    return run_starts, state_by_start[run_starts]


def fit_language_model(
    labelled: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, skipping rows with a null ``lang``.

    A language with more than ``documents_per_language`` rows is downsampled to about that many.
    Languages whose texts contain no letters are excluded. Languages are ordered by descending row
    count, then by name, and that order breaks all ties.
    """
    rows = labelled.select(
        "doc_id", corpus.sanitized_text(), col("lang").cast("string")
    )
    rows = rows.filter("lang IS NOT NULL")
    ranked_languages = rows.groupBy("lang").count().orderBy(desc("count"), "lang")
    row_counts = dict(ranked_languages.take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    labels = list(row_counts)
    alphabet = build_alphabet()

    language_id = (
        array_position(lit(labels).cast("array<string>"), col("lang")) - 1
    ).cast("int")
    row_count = get(lit(list(row_counts.values())).cast("array<long>"), language_id)
    sample = rows.filter(
        deterministic_uniform("doc_id", "text") * row_count <= documents_per_language
    )
    partial_counts = corpus.map_batches(
        sample.select(language_id.alias("language"), "text"),
        lambda batch: _count_features(batch, alphabet),
        "cell long, count double",
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(labels), _FEATURES + len(SCRIPTS)), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()

    is_trainable = counts[:, _FEATURES:].any(axis=1)
    ngram_freqs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[is_trainable], [_FEATURES])
    )
    background = ngram_freqs.sum(axis=0) / max(len(ngram_freqs), 1) + 1 / _FEATURES
    weights = np.log(ngram_freqs + _SMOOTHING * background)
    languages = [
        label for label, has_letters in zip(labels, is_trainable) if has_letters
    ]
    return LanguageModel(
        languages, weights, script_shares >= MIN_SCRIPT_SHARE, alphabet
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to every row, based only on its full text.

    ``spans`` lists the single-language spans as code point offsets, end exclusive. ``lang_pred`` is
    the language with the most letters, weighting each span by its confidence, and ``score`` is that
    language's share of all letters. A phrase repeated within a text counts once in both. Letters in
    a script unknown to the model count towards no language; a text with only such letters gets the
    model's first language and a score of 0.

    A text that is null or has no letters is ``und`` with a score of 0, as is every text if the
    model has no languages. Ids may be null or duplicated. Existing columns with the output names
    are overwritten and others pass through. Empty input gives an empty result.
    """
    prediction = _prediction_column(documents.sparkSession, model, switch_penalty)
    return documents.withColumns(
        {n: prediction[n] for n in ("lang_pred", "score", "spans")}
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose ``identify_languages`` score is above ``min_score``, unchanged.

    A model with no languages can't score texts, so every text containing a letter is then kept.
    """
    if not model.languages:
        return documents.filter(corpus.sanitized_text().rlike(r"\p{L}"))
    prediction = _prediction_column(documents.sparkSession, model, SWITCH_PENALTY)
    return documents.filter(prediction["score"] > min_score)


def _prediction_column(
    spark: SparkSession, model: LanguageModel, switch_penalty: float
) -> Column:
    def predict(batch):
        texts = batch.to_pylist()
        chunks = slice_by_weight(
            list(map(len, texts)), _LATTICE_CELLS // max(len(model.languages), 4)
        )
        return list(
            chain(*[model.predict(texts[chunk], switch_penalty) for chunk in chunks])
        )

    return corpus.apply_arrow_udf(
        spark, predict, _PREDICTION_TYPE, corpus.sanitized_text()
    )


def _count_features(batch: pa.RecordBatch, alphabet: np.ndarray) -> dict:
    """Return a sparse count matrix with a row per language: n-grams, then letters per script."""
    cells, counts = [], []
    for language_id, row_indices in groups(batch["language"].to_numpy()):
        words = Words(batch["text"].take(row_indices).to_pylist(), alphabet)
        word_counts = np.bincount(words.entries)
        weights = words.repeat_by_character(word_counts)
        ngram_counts = sum(
            np.bincount(features, weights, _FEATURES) for features in words.ngrams()
        )
        row = np.append(
            ngram_counts,
            np.bincount(words.scripts, word_counts * words.letters, len(SCRIPTS)),
        )
        cells.append(language_id * len(row) + np.flatnonzero(row))
        counts.append(row[row > 0])
    return {"cell": np.concatenate(cells), "count": np.concatenate(counts)}
