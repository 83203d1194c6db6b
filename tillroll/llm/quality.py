"""Document filtering with a short-circuit cascade of quality rules.

Each rule is profiled on a sample, on the executors. Rules then run in descending order of
rejections per second, and evaluation stops at the first rule that rejects a document. The order
affects the filter's cost and which rule is reported, but never which documents are kept.

Most thresholds follow Rae et al., "Scaling Language Models" (2021), relaxed to suit any language
with space-delimited words.
"""

import operator
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm import corpus

SAMPLE_SIZE = 500
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITESPACE = b" \t\n\v\f\r"
_DIGITS = b"0123456789"
_UPPERCASE = bytes(range(ord("A"), ord("Z") + 1))
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_ASCII_NON_LETTERS = bytes(
    code for code in range(0x21, 0x7F) if not chr(code).isalpha()
)
_BULLETS = tuple(mark.encode() for mark in ("-", "*", "•", "‣", "◦", "▪"))
_ELLIPSES = tuple(mark.encode() for mark in ("...", "…"))


class Text:
    """Lazily computed quality metrics for a UTF-8 text."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    def count(self, characters: bytes) -> int:
        """Count the bytes of the text that appear in ``characters``."""
        return len(self.content) - len(self.content.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.content.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.content.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.content.translate(None, _WHITESPACE + _UTF8_CONTINUATIONS))

    @cached_property
    def n_symbols(self) -> int:
        """The number of occurrences of ``SYMBOLS``."""
        return self.count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by repeated n-grams of ``REPEAT_WINDOW`` words."""
        ngrams = list(zip(*[self.words[shift:] for shift in range(REPEAT_WINDOW)]))
        if len(set(ngrams)) == len(ngrams):
            return 0
        ngram_counts = Counter(ngrams)
        starts = [
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        ]
        return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


# A rule returns True to reject a text. Its function name is reported in ``rejected_by``.
Rule = Callable[[Text], bool]


def too_few_words(text: Text) -> bool:
    """Reject if the text has fewer than 20 words."""
    return text.n_words < 20


def repeated_passages(text: Text) -> bool:
    """Reject if over 30% of the words are in repeated n-grams."""
    return 100 * text.n_repeat_words > 30 * text.n_words


def repeated_lines(text: Text) -> bool:
    """Reject if over 30% of the lines, and more than two, duplicate an earlier line."""
    return text.n_dup_lines > max(2, 0.3 * len(text.lines))


def stuttering(text: Text) -> bool:
    """Reject if over 30% of the words repeat the previous word."""
    return sum(map(operator.eq, text.words, text.words[1:])) > 0.3 * text.n_words


def odd_word_length(text: Text) -> bool:
    """Reject if the mean word length is under 2 or over 15 characters."""
    return not 2 * text.n_words <= text.word_chars <= 15 * text.n_words


def many_symbols(text: Text) -> bool:
    """Reject if the symbol-to-word ratio exceeds 0.1."""
    return text.n_symbols > 0 and 10 * text.n_symbols > text.n_words


def few_words_with_letters(text: Text) -> bool:
    """Reject if over 30% of the words contain only ASCII digits and punctuation."""
    return (
        len(text.content.translate(None, _ASCII_NON_LETTERS).split())
        < 0.7 * text.n_words
    )


def mostly_digits(text: Text) -> bool:
    """Reject if over half of the non-whitespace characters are digits."""
    return 2 * text.count(_DIGITS) > text.word_chars


def mostly_capitals(text: Text) -> bool:
    """Reject if over half of the non-whitespace characters are uppercase A-Z."""
    return 2 * text.count(_UPPERCASE) > text.word_chars


def mostly_bullets(text: Text) -> bool:
    """Reject if over 90% of the lines, and more than two, start with a bullet."""
    n_bullet_lines = sum(line.lstrip().startswith(_BULLETS) for line in text.lines)
    return n_bullet_lines > max(2, 0.9 * len(text.lines))


def many_cut_off_lines(text: Text) -> bool:
    """Reject if over 30% of the lines, and more than two, end in an ellipsis."""
    n_ellipsis_lines = sum(line.rstrip().endswith(_ELLIPSES) for line in text.lines)
    return n_ellipsis_lines > max(2, 0.3 * len(text.lines))


def placeholder_text(text: Text) -> bool:
    """Reject if the text contains "lorem ipsum", ignoring case."""
    return b"lorem ipsum" in text.content.lower()


BASE_RULES = (too_few_words, repeated_passages)
RULES = (
    *BASE_RULES,
    repeated_lines,
    stuttering,
    odd_word_length,
    many_symbols,
    few_words_with_letters,
    mostly_digits,
    mostly_capitals,
    mostly_bullets,
    many_cut_off_lines,
    placeholder_text,
)


@dataclass(frozen=True)
class Step:
    """A rule with its cost (CPU seconds per document) and rejection rate on the sample."""

    rule: Rule
    cost: float
    selectivity: float


def plan_cascade(
    documents: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = SAMPLE_SIZE
) -> list[Step]:
    """Profile each rule in isolation on up to ``sample_size`` documents, then order the rules."""

    def profile_batch(texts):
        return [
            [_profile_rule(rule, text.content) for rule in rules]
            for text in _iter_text_metrics(texts)
        ]

    profile_col = corpus.apply_arrow_udf(
        documents.sparkSession,
        profile_batch,
        "array<array<double>>",
        corpus.sanitized_text(),
    )
    sample = (
        corpus.sample_documents(documents, sample_size)
        .select(profile_col)
        .take(sample_size)
    )
    profiles = np.array([row[0] for row in sample]).reshape(len(sample), len(rules), 2)
    return order_rules(rules, seconds=profiles[..., 0], rejected=profiles[..., 1] > 0)


def order_rules(
    rules: Sequence[Rule], seconds: np.ndarray, rejected: np.ndarray
) -> list[Step]:
    """Greedily order rules by rejections per unit cost, given one profiling row per document.

    Documents rejected by an earlier rule don't count towards later rules. Ties go to the cheaper
    rule, then to the one listed first.
    """
    n_docs = max(len(seconds), 1)
    costs = np.maximum(seconds.sum(axis=0) / n_docs, 1e-9)
    steps = []
    pending = list(range(len(rules)))
    remaining_rejections = rejected
    while pending:
        gains = remaining_rejections.sum(axis=0) / costs
        best = max(pending, key=lambda index: (gains[index], -costs[index]))
        steps.append(Step(rules[best], costs[best], rejected[:, best].sum() / n_docs))
        pending.remove(best)
        remaining_rejections = remaining_rejections[~remaining_rejections[:, best]]
    return steps


def filter_by_quality(
    documents: DataFrame, cascade: Sequence[Step] | None = None
) -> DataFrame:
    """Return the rows ``assess_quality`` would keep, unchanged, computing only required metrics."""
    rules = _resolve_rules(documents, cascade)

    def passes_rules(texts):
        return [
            _first_failed_rule(rules, text) is None
            for text in _iter_text_metrics(texts)
        ]

    spark = documents.sparkSession
    return documents.filter(
        corpus.apply_arrow_udf(spark, passes_rules, "boolean", corpus.sanitized_text())
    )


def assess_quality(
    documents: DataFrame, cascade: Sequence[Step] | None = None
) -> DataFrame:
    """Add the ``METRICS`` columns, ``base_failed``, ``kept`` and ``rejected_by`` to every row.

    ``base_failed`` is true if any of ``BASE_RULES`` rejects the text, and ``rejected_by`` names the
    first rule in the cascade that rejects it. By default the cascade is planned on ``documents``.

    Null texts are treated as empty: all metrics are 0 and ``too_few_words`` rejects them. Long
    texts are never truncated. Rows are evaluated independently, so IDs may be null or duplicated.
    Existing columns with the same names are replaced and other columns pass through. Empty input
    produces empty output.
    """
    rules = _resolve_rules(documents, cascade)

    def assess_text(text):
        rejected_by = _first_failed_rule(rules, text)
        base_failed = any(rule(text) for rule in BASE_RULES)
        return (
            *[getattr(text, name) for name in METRICS],
            base_failed,
            not rejected_by,
            rejected_by,
        )

    column_types = dict.fromkeys(METRICS, "long")
    column_types |= {
        "base_failed": "boolean",
        "kept": "boolean",
        "rejected_by": "string",
    }
    assessment = corpus.apply_arrow_udf(
        documents.sparkSession,
        lambda texts: [assess_text(text) for text in _iter_text_metrics(texts)],
        ", ".join(f"{name} {data_type}" for name, data_type in column_types.items()),
        corpus.sanitized_text(),
    )
    return documents.withColumns({name: assessment[name] for name in column_types})


def _resolve_rules(documents: DataFrame, cascade: Sequence[Step] | None) -> list[Rule]:
    return [
        step.rule for step in (plan_cascade(documents) if cascade is None else cascade)
    ]


def _first_failed_rule(rules: Sequence[Rule], text: Text) -> str | None:
    return next((rule.__name__ for rule in rules if rule(text)), None)


def _profile_rule(rule: Rule, content: bytes) -> list[float]:
    """Return the rule's CPU seconds, including metric computation, and a 0/1 rejection flag."""
    start_time = time.thread_time()
    is_rejected = rule(Text(content))
    return [time.thread_time() - start_time, float(is_rejected)]


def _iter_text_metrics(texts: pa.Array) -> Iterator[Text]:
    return map(Text, texts.cast(pa.large_binary()).to_pylist())
