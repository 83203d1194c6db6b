"""PII detection and redaction using weak supervision, with no labelled training data.

High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on
them. Expectation-maximisation (EM) over the votes of the whole corpus estimates each labeler's
reliability (Dawid and Skene, 1979). EM then trains a logistic classifier on span shape and context
words to resolve cases where the votes are inconclusive (Raykar et al., "Learning From Crowds",
2010). Spans identified by format alone (``certain``) are always kept, and serve as known positives
during training.
"""

import re
import warnings
import zlib
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.functions.columns import deterministic_uniform
from tillroll.llm import corpus
from tillroll.llm.pii_labelers import LABELERS
from tillroll.llm.pii_spans import KINDS, Span, find_spans
from tillroll.sources.tables import stage

# The classifier is trained on at most this many distinct examples.
MAX_EXAMPLES = 50_000
FEATURES = 1 << 16
CONTEXT_WINDOW_WORDS = 4
# Priors for labeler reliability and the share of true spans, and their weight as a pseudo-count.
PRIOR_RELIABILITY = 0.95
PRIOR_SHARE = 0.25
PRIOR_EXAMPLES = 10
# Cap on the log odds from the prior and features, so they can't outweigh a reliable labeler's vote.
MAX_BELIEF = 2.0
# Fitting has converged once no probability, or no weight, changes by more than its tolerance.
PROBABILITY_TOLERANCE = 1e-4
WEIGHT_TOLERANCE = 1e-3
MAX_ITERATIONS = 5_000

_RELIABILITY_RANGE = (0.5, 0.99)
_CONTEXT_CHARS = 48
_WORD = re.compile(r"[^\W_]+")
_EXAMPLE_SCHEMA = (
    "kind int, certain boolean, votes array<int>, features array<int>, count long"
)
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, certain: boolean, score: double>>"


class Example(NamedTuple):
    """A featurized span: its kind index, ``certain`` flag, labeler votes and hashed features."""

    kind: int
    certain: bool
    votes: tuple[int, ...]
    features: tuple[int, ...]


@dataclass(frozen=True)
class SpanClassifier:
    """PII model with labeler ``reliability``, per-kind prior ``share`` and feature ``weights``."""

    reliability: np.ndarray
    share: np.ndarray
    weights: np.ndarray

    def probabilities(self, kind, certain, votes, features) -> np.ndarray:
        """Return each example's PII probability, given one array per ``Example`` field."""
        feature_logits = _log_odds(self.share)[kind] + self.weights[features].sum(
            axis=1
        )
        logits = feature_logits.clip(-MAX_BELIEF, MAX_BELIEF) + votes @ _log_odds(
            self.reliability
        )
        return np.where(certain, 1.0, _logistic(logits))


def fit_span_classifier(
    documents: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SpanClassifier:
    """Fit a classifier on the spans in ``documents``, falling back to the priors if there are none.

    Reliabilities are estimated from the counts of all vote patterns, of which there are at most
    ``3 ** len(LABELERS)`` per kind. Only the feature weights are fitted on a sample.
    """
    batch_counts = corpus.map_batches(
        documents.select(corpus.sanitized_text()), _count_examples, _EXAMPLE_SCHEMA
    )
    total_count = F.sum("count").alias("count")
    examples = stage(
        batch_counts.groupBy(*Example._fields).agg(total_count), "span-examples"
    )
    vote_patterns = (
        examples.groupBy("kind", "certain", "votes").agg(total_count).collect()
    )
    model = estimate_reliability(sorted(vote_patterns))
    is_sampled = (
        deterministic_uniform(*Example._fields) * examples.count() <= max_examples
    )
    sample = examples.filter(is_sampled).drop("count").take(max_examples)
    return train_weights(model, sorted(sample))


def estimate_reliability(vote_patterns: list[tuple]) -> SpanClassifier:
    """Fit a classifier with zero feature weights from ``(kind, certain, votes, count)`` rows.

    The E-step computes span posteriors from the votes, and the M-step re-estimates labeler
    reliabilities and per-kind priors from those posteriors.
    """
    weights = np.zeros(FEATURES)
    model = SpanClassifier(
        np.full(len(LABELERS), PRIOR_RELIABILITY),
        np.full(len(KINDS), PRIOR_SHARE),
        weights,
    )
    if not vote_patterns:
        return model
    kind, certain, votes, count = _to_column_arrays(vote_patterns)
    empty_features = np.empty((len(kind), 0), int)
    prev_posterior = np.inf
    for _ in range(MAX_ITERATIONS):
        posterior = model.probabilities(kind, certain, votes, empty_features)
        if np.abs(posterior - prev_posterior).max() <= PROBABILITY_TOLERANCE:
            return model
        correct_votes = (count * posterior) @ (votes > 0) + (
            count * (1 - posterior)
        ) @ (votes < 0)
        reliability = _smoothed_rate(
            correct_votes, count @ np.abs(votes), PRIOR_RELIABILITY
        )
        positives, totals = (
            np.bincount(kind, w, len(KINDS)) for w in (count * posterior, count)
        )
        share = _smoothed_rate(positives, totals, PRIOR_SHARE)
        model = SpanClassifier(reliability.clip(*_RELIABILITY_RANGE), share, weights)
        prev_posterior = posterior
    warnings.warn("the labelers' reliabilities haven't converged", RuntimeWarning, 2)
    return model


def train_weights(model: SpanClassifier, examples: list[Example]) -> SpanClassifier:
    """Return ``model`` with feature weights fitted to the labeler votes on ``examples``.

    Each iteration computes span posteriors from the votes and features, then takes a gradient step
    towards predicting them from the features alone. Steps are scaled by an upper bound on the
    curvature, so they never overshoot.
    """
    if not examples:
        return model
    kind, certain, votes, features = _to_column_arrays(examples)
    n_active = features.shape[1]
    curvature = np.bincount(features.ravel(), minlength=FEATURES) * n_active / 4 + 1
    for _ in range(MAX_ITERATIONS):
        predicted = _logistic(
            _log_odds(model.share)[kind] + model.weights[features].sum(axis=1)
        )
        errors = model.probabilities(kind, certain, votes, features) - predicted
        gradient = (
            np.bincount(features.ravel(), errors.repeat(n_active), FEATURES)
            - model.weights
        )
        step = gradient / curvature
        if np.abs(step).max() <= WEIGHT_TOLERANCE:
            return model
        model = SpanClassifier(model.reliability, model.share, model.weights + step)
    warnings.warn("the span classifier's weights haven't converged", RuntimeWarning, 2)
    return model


def find_personal_data(
    documents: DataFrame, model: SpanClassifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Add a ``spans`` column with the PII spans that are certain or score above ``threshold``.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points (end exclusive), a
    ``certain`` flag and a ``score``. Spans are sorted in ``KINDS`` order, then by start, and may
    overlap. By default the model is fitted on ``documents``.

    Null or empty texts have no spans, and long texts are never truncated. IDs may be null or
    duplicated, and identical texts get identical spans. An existing ``spans`` column is replaced
    and other columns pass through. Empty input produces empty output.
    """
    model = model or fit_span_classifier(documents)

    def classify_batch(batch):
        texts = batch.to_pylist()
        spans = [sorted(find_spans(text), key=_span_sort_key) for text in texts]
        examples = [
            featurize_span(text, span)
            for text, doc_spans in zip(texts, spans)
            for span in doc_spans
        ]
        scores = iter(
            model.probabilities(*_to_column_arrays(examples)) if examples else ()
        )
        return [
            [
                (*span, p)
                for span, p in zip(doc_spans, scores)
                if span.certain or p > threshold
            ]
            for doc_spans in spans
        ]

    spans = corpus.apply_arrow_udf(
        documents.sparkSession, classify_batch, _SPANS_TYPE, corpus.sanitized_text()
    )
    return documents.withColumn("spans", spans)


def redact(documents: DataFrame) -> DataFrame:
    """Replace each span in the output of ``find_personal_data`` with a tag like ``[EMAIL]``.

    Overlapping spans are merged under the first span's tag. The ``spans`` column is dropped.
    """

    def redact_batch(texts, spans):
        return list(map(_redact_text, texts.to_pylist(), spans.to_pylist()))

    spark = documents.sparkSession
    text = corpus.apply_arrow_udf(
        spark, redact_batch, "string", corpus.sanitized_text(), col("spans")
    )
    return documents.withColumn("text", text).drop("spans")


def featurize_span(text: str, span: Span) -> Example:
    """Compute the labeler votes and hashed features for a span."""
    value = text[span.start : span.end]
    before = _WORD.findall(
        text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    )
    after = _WORD.findall(text[span.end : span.end + _CONTEXT_CHARS].lower())
    votes = tuple(
        labeler(span.kind, value, before[-CONTEXT_WINDOW_WORDS:])
        for labeler in LABELERS
    )
    raw_features = (
        _WORD.sub("w", value),
        min(len(value), 64),
        before[-1:],
        before[-2:-1],
        after[:1],
    )
    features = tuple(
        zlib.crc32(f"{span.kind} {index} {feature}".encode()) % FEATURES
        for index, feature in enumerate(raw_features)
    )
    return Example(KINDS.index(span.kind), span.certain, votes, features)


def _count_examples(batch: pa.RecordBatch) -> dict:
    texts = batch["text"].to_pylist()
    counts = Counter(
        featurize_span(text, span) for text in texts for span in find_spans(text)
    )
    columns = {
        name: [getattr(example, name) for example in counts] for name in Example._fields
    }
    return {**columns, "count": list(counts.values())}


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _span_sort_key(span: Span) -> tuple:
    return KINDS.index(span.kind), span.start, span.end


def _to_column_arrays(rows: list[tuple]) -> list[np.ndarray]:
    return [np.array(column) for column in zip(*rows)]


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + prior * PRIOR_EXAMPLES) / (trials + PRIOR_EXAMPLES)


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
