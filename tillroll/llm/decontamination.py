"""Detect benchmark contamination in training documents using spaced seeds, in pure Spark SQL.

A seed is the hash of the words that a fixed mask selects from a span of text. The masks are chosen
so that, wherever the allowed substitutions fall in a window, at least one seed is unaffected (Ma,
Tromp and Li, "PatternHunter", 2002). Documents and benchmark items are joined on their seeds, and
each hit is verified by comparing the surrounding words. Words are runs of letters and digits; case,
whitespace and punctuation are ignored.
"""

import math
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillroll.llm import corpus
from tillroll.operators.joins import Lookup
from tillroll.operators.ranking import first_per_group
from tillroll.sources.tables import stage

# Kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED = r"\x{3040}-\x{30ff}\x{3400}-\x{9fff}"
WORD_PATTERN = rf"[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]]+|[{_UNSPACED}]"
# The Bloom filter has at most 2**FILTER_BITS rows of 16 bytes, sized for six seeds per row.
FILTER_BITS = 21
# Texts are split into overlapping blocks, each covering the seeds of this many words.
BLOCK_WORDS = 256


@dataclass(frozen=True)
class OverlapRule:
    """An overlap is ``window`` consecutive words with at most ``substitutions`` mismatches.

    In each of the ``masks``, 1 marks a word that is hashed and 0 one that is ignored. Masks that
    could miss an overlap raise ``ValueError``.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        if not self.masks or max(map(len, self.masks)) > self.window:
            raise ValueError("there must be masks, and none longer than the window")
        placements = [
            {shift + position for position in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def reach(self) -> int:
        """The maximum offset of a seed from the start of a window containing it, in words."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule | None = None,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Find the documents that overlap ``benchmark``, which has ``item_id`` and ``text`` columns.

    Returns one row per overlapping document with ``doc_id``, ``text_hash``, the sorted ``item_ids``
    and ``n_overlap_words``. If several items match a passage on the same words, only the smallest
    id is guaranteed to be listed. An item shorter than the window must match exactly and in full;
    one shorter than every mask is ignored.

    Document seeds are pre-filtered with a Bloom filter of the benchmark's seeds, whose size is
    bounded by ``filter_bits``. Only seeds that pass are staged and joined. The join removes false
    positives, so the filter doesn't affect the result, however large the benchmark.
    """
    rule = rule or OverlapRule()
    benchmark_lookup = Lookup(_benchmark_seeds(benchmark, rule), ["seed"])

    slot = shiftrightunsigned("seed", 64 - filter_bits)
    bits = expr(
        " | ".join(f"shiftleft(1L, int((seed >> {6 * i}) & 63))" for i in range(4))
    )
    bloom = benchmark_lookup.table.groupBy(slot.alias("slot")).agg(
        bit_or(bits).alias("bits")
    )
    in_bloom = (slot == col("slot")) & (col("bits").bitwiseAND(bits) == bits)
    seeds = _explode_seeds(documents, corpus.document_key_columns(), rule).join(
        broadcast(bloom), in_bloom
    )
    hits = stage(
        seeds.select(*corpus.DOCUMENT_KEY, "at", "seed", _seed_context(rule)),
        "seed-hits",
    )

    verified = _verify(_join_candidates(hits, benchmark_lookup, rule), rule)
    positions = expr(
        "transform(collect_set(struct(first, last)), s -> sequence(s.first, s.last))"
    )
    return verified.groupBy(corpus.DOCUMENT_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        size(array_distinct(flatten(positions))).cast("long").alias("n_overlap_words"),
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlap_words`` and ``item_ids`` for every row.

    Null and empty texts never match, on either side, and long texts are not truncated. Each row is
    evaluated on its own text, so ids may be null or duplicated. An item with a null id counts as a
    match but isn't listed. Other columns are ignored. Empty input gives an empty result, and an
    empty benchmark flags no documents.
    """
    overlaps = Lookup(find_overlaps(documents, benchmark, rule), corpus.DOCUMENT_KEY)
    return overlaps.join(
        documents.select(corpus.document_key_columns()), "left"
    ).selectExpr(
        "doc_id",
        "n_overlap_words IS NOT NULL AS contaminated",
        "coalesce(n_overlap_words, 0) AS n_overlap_words",
        "coalesce(item_ids, array()) AS item_ids",
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving all columns unchanged."""
    overlaps = find_overlaps(documents, benchmark, rule).select(corpus.DOCUMENT_KEY)
    keyed_rows = corpus.to_keyed_rows(documents)
    return (
        Lookup(overlaps, corpus.DOCUMENT_KEY)
        .join(keyed_rows, "left_anti")
        .select("row.*")
    )


def _benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return each distinct seed and context, with the number of words ``needed`` for an overlap."""
    mask_length = get(lit([len(mask) for mask in rule.masks]), "mask")
    seeds = _explode_seeds(benchmark, [col("item_id")], rule)
    seeds = seeds.filter(col("at") + mask_length <= col("n_words"))
    required_words = least("n_words", lit(rule.window)).alias("needed")
    grouped = seeds.groupBy(
        "seed", _seed_context(rule).alias("item_around"), required_words
    )
    return grouped.agg(F.min("item_id").alias("item_id"))


def _explode_seeds(
    texts: DataFrame, key_columns: list[Column], rule: OverlapRule
) -> DataFrame:
    """Emit a row per mask and word position ``at``, with its ``seed`` and ``index`` in ``block``.

    Generated code shares one block across its rows, so drop that column before any shuffle.
    """
    mask_ids = explode(lit(list(range(len(rule.masks)))))
    last_position = least(col("start") + BLOCK_WORDS, "n_words") - 1
    exploded = (
        _split_into_blocks(texts, key_columns, rule)
        .withColumn("mask", mask_ids)
        .withColumn("at", explode(sequence("start", last_position)))
        .withColumn("index", col("at") - col("start") + rule.reach)
    )
    seeds = [
        xxhash64("mask", *[_word_at(offset) for offset in _mask_positions(mask)])
        for mask in rule.masks
    ]
    seed = seeds[0]
    for mask_id, mask_seed in enumerate(seeds[1:], 1):
        seed = when(col("mask") == mask_id, mask_seed).otherwise(seed)
    return exploded.withColumn("seed", seed)


def _split_into_blocks(
    texts: DataFrame, key_columns: list[Column], rule: OverlapRule
) -> DataFrame:
    """Split each text into bounded blocks of word hashes, overlapping enough to cover every window.

    A ``block`` begins ``rule.reach`` words before its ``start``, null-padded before the text.
    """
    n_words = size("words")

    def build_block(start: Column) -> Column:
        end = least(start + BLOCK_WORDS + rule.window - 1, n_words)
        hashes = transform(
            sequence(start - rule.reach, end - 1),
            lambda position: when(position >= 0, xxhash64(get("words", position))),
        )
        return struct(
            n_words.alias("n_words"), start.alias("start"), hashes.alias("block")
        )

    words = regexp_extract_all(lower(col("text").cast("string")), lit(WORD_PATTERN), 0)
    starts = when(n_words > 0, sequence(lit(0), n_words - 1, lit(BLOCK_WORDS)))
    tokenized = texts.select(*key_columns, words.alias("words"))
    return tokenized.select("*", inline(transform(starts, build_block))).drop("words")


def _seed_context(rule: OverlapRule) -> Column:
    """Return the word hashes of all windows that can contain the seed; null outside the text."""
    return array(
        *[_word_at(offset) for offset in range(-rule.reach, rule.window)]
    ).alias("around")


def _join_candidates(
    hits: DataFrame, benchmark_lookup: Lookup, rule: OverlapRule
) -> DataFrame:
    """Join each hit to the benchmark contexts that share its seed, with bounded fan-out.

    A boilerplate phrase skews the join by producing one seed with thousands of contexts. Such hot
    seeds are replaced on both sides by more selective ones that each imply an overlap, so one item
    per refined seed is enough.
    """
    max_fanout = (rule.reach + 1) * math.comb(rule.window, rule.substitutions)
    hot_seeds = (
        benchmark_lookup.table.groupBy("seed").count().filter(col("count") > max_fanout)
    )
    hot_lookup = Lookup(hot_seeds, ["seed"], seeds=count("*"))
    if not hot_lookup.measured["seeds"]:
        return benchmark_lookup.join(hits)
    items = _refine_seeds(
        hot_lookup.join(benchmark_lookup.table, "left_semi"), "item_around", rule
    )
    items = first_per_group(
        items.filter("length = needed"), ["seed"], ["item_id", "item_around"]
    )
    items = hot_lookup.join(benchmark_lookup.table, "left_anti").union(
        items.select(benchmark_lookup.table.columns)
    )
    refined_hits = _refine_seeds(
        hot_lookup.join(hits, "left_semi"), "around", rule
    ).select(hits.columns)
    return Lookup(items, ["seed"]).join(
        hot_lookup.join(hits, "left_anti").union(refined_hits)
    )


def _refine_seeds(
    seeds: DataFrame, context_column: str, rule: OverlapRule
) -> DataFrame:
    """Derive a seed for each complete window in the context and each set of ignored positions."""
    variants = [
        f"({shift}, {length}, array({', '.join(map(str, (-1, *ignored)))}))"
        for shift in range(rule.reach + 1)
        for length in range(rule.window - rule.reach, rule.window + 1)
        for ignored in combinations(
            range(length), rule.substitutions * (length == rule.window)
        )
    ]
    windows = (
        seeds.selectExpr(
            "*", f"inline(array({', '.join(variants)})) AS (shift, length, ignored)"
        )
        .withColumn("stretch", F.slice(context_column, col("shift") + 1, "length"))
        .filter("forall(stretch, word -> word IS NOT NULL)")
    )
    compared_words = expr(
        "filter(stretch, (word, place) -> NOT array_contains(ignored, place))"
    )
    return windows.withColumn(
        "seed", xxhash64("seed", "shift", "ignored", compared_words)
    )


def _verify(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return a row per matching window around a hit, with its ``first`` and ``last`` word position.

    A word missing from either text makes the sum null, so a window must lie within both texts.
    """
    differences = "zip_with(around, item_around, (ours, theirs) -> int(ours != theirs))"
    n_mismatches = (
        "aggregate(slice(differences, shift + 1, needed), 0, (sum, each) -> sum + each)"
    )
    max_mismatches = f"if(needed = {rule.window}, {rule.substitutions}, 0)"
    shifts = f"filter(sequence(0, {rule.reach}), shift -> {n_mismatches} <= {max_mismatches})"
    windows = hits.withColumn("differences", expr(differences))
    windows = windows.withColumn("shift", explode(expr(shifts)))
    window_start = col("at") - rule.reach + col("shift")
    return windows.withColumns(
        {"first": window_start, "last": window_start + col("needed") - 1}
    )


def _word_at(offset: int) -> Column:
    return get("block", col("index") + offset)


def _mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]
