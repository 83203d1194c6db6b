"""Remove lines shared by many documents, using a sharded minimal perfect hash index.

A line's key is the line with surrounding ASCII whitespace stripped and A-Z lowercased. Keys are
only ever shuffled as 128-bit hashes. Every distinct hash gets a slot in one shard's fingerprint and
count arrays. Shards are tiered by document frequency, so a lookup of common lines skips the shards
of rare lines, which make up nearly all of the index.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillroll.llm import corpus
from tillroll.llm.arrays import groups
from tillroll.llm.perfect_hash import CountTable
from tillroll.operators.joins import Lookup
from tillroll.session import get_shuffle_partitions
from tillroll.sources.tables import stage

# Tier t holds the lines found in at least TIER_FLOORS[t] documents but fewer than the next floor.
TIER_FLOORS = (1, 2, 8)
MIN_SHARD_KEYS = 1_000
MAX_SHARD_KEYS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20
PROBES_PER_TASK = 1_000_000

_CLEANED_TYPE = "text string, n_lines long, n_dropped long"
_SHARD_KEY = ["tier", "shard"]
_SHARD_SCHEMA = "tier long, shard long, hits long, " + ", ".join(
    f"{name} binary" for name in CountTable.FIELDS
)


@dataclass(frozen=True)
class LineIndex:
    """A sharded index of the document frequency of each line key.

    ``shards`` is a staged table with one ``CountTable`` per row and its sum of counts as ``hits``.
    ``shard_counts`` maps each tier to its number of shards, and ``hits`` is the sum of all counts.
    """

    shards: DataFrame
    shard_counts: dict[int, int]
    hits: int

    def reaching(self, count: int) -> "LineIndex":
        """Return the index pruned to the tiers that can contain counts of at least ``count``."""
        min_tier = sum(count >= floor for floor in TIER_FLOORS[1:])
        shard_counts = {
            tier: n_shards
            for tier, n_shards in self.shard_counts.items()
            if tier >= min_tier
        }
        return LineIndex(
            self.shards.filter(col("tier") >= min_tier), shard_counts, self.hits
        )


def index_lines(documents: DataFrame) -> LineIndex:
    """Index the document frequency of every non-empty line key. Each row counts as a document."""
    texts = documents.select(corpus.sanitized_text())
    partial_counts = corpus.map_batches(
        texts, _emit_key_counts, "high long, low long, documents long"
    )
    key_counts = partial_counts.groupBy("high", "low").agg(
        F.sum("documents").alias("documents")
    )
    tier = sum((col("documents") >= floor).cast("long") for floor in TIER_FLOORS[1:])
    keys = stage(key_counts.withColumn("tier", tier), "line-counts")

    tier_stats = (
        keys.groupBy("tier")
        .agg(F.count("*").alias("keys"), F.sum("documents"))
        .collect()
    )
    keys_per_partition = sum(
        size for _, size, _ in tier_stats
    ) // get_shuffle_partitions(documents.sparkSession)
    keys_per_shard = min(max(keys_per_partition, MIN_SHARD_KEYS), MAX_SHARD_KEYS)
    shard_counts = {
        tier: math.ceil(size / keys_per_shard) for tier, size, _ in tier_stats
    }
    sharded = keys.withColumn("shard", _shard_of_key(shard_counts)).groupBy(_SHARD_KEY)
    shards = stage(sharded.applyInArrow(_build_shard, _SHARD_SCHEMA), "line-index")
    return LineIndex(shards, shard_counts, sum(hits for _, _, hits in tier_stats))


def drop_common_lines(
    documents: DataFrame,
    min_documents: int = 10,
    index: LineIndex | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the lines whose key occurs in at least ``min_documents`` documents from every text.

    Returns one row per input row: the input as the struct ``row``, the cleaned ``text``, the
    original ``n_lines`` and ``n_dropped``. Counts come from ``index``, which is built from
    ``documents`` by default. If the required shards fit in ``max_broadcast_bytes``, they are
    broadcast to avoid a shuffle; otherwise the line hashes are shuffled to their shards.

    A null or empty text counts as one empty line, and blank lines are always kept. Long texts are
    not truncated. A line counts once per row, so duplicate rows count as separate documents. Other
    columns don't affect the result, whatever their names or values. Empty input gives an empty
    result.
    """
    index = (index or index_lines(documents)).reaching(min_documents)
    index_bytes = F.sum(sum(octet_length(name) for name in CountTable.FIELDS))
    if (index.shards.agg(index_bytes).first()[0] or 0) <= max_broadcast_bytes:
        cleaned = _probe_with_broadcast(documents, index, min_documents)
    else:
        cleaned = _probe_with_shuffle(documents, index, min_documents)
    return cleaned.select("row", "cleaned.*")


def without_common_lines(documents: DataFrame, min_documents: int = 10) -> DataFrame:
    """Return all rows and columns of ``documents``, with ``text`` cleaned by ``drop_common_lines``.

    The ``n_chars`` column is recomputed if present.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in documents.columns:
        length = F.length("text").cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", length)
    return (
        drop_common_lines(documents, min_documents)
        .select(row.alias("row"))
        .select("row.*")
    )


def _probe_with_broadcast(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    spark = documents.sparkSession
    shard_counts = index.shard_counts
    broadcast_shards = spark.sparkContext.broadcast(
        {(row["tier"], row["shard"]): row for row in index.shards.toArrow().to_pylist()}
    )

    def clean(texts):
        lines = _split_lines(texts)
        digests = [_hash_lines(doc_lines) for doc_lines in lines]
        keys = _digests_to_keys(set().union(*digests))
        counts = np.zeros(len(keys), np.int64)
        for tier, n_shards in shard_counts.items():
            for shard, indices in groups(keys[:, 0] % n_shards):
                if (tier, shard) in broadcast_shards.value:
                    counts[indices] += CountTable(broadcast_shards.value[tier, shard])[
                        keys[indices]
                    ]
        common = {key.tobytes() for key in keys[counts >= min_documents]}
        return [_filter_lines(*document, common) for document in zip(lines, digests)]

    cleaned = corpus.apply_arrow_udf(
        spark, clean, _CLEANED_TYPE, corpus.sanitized_text()
    )
    return documents.select(struct("*").alias("row"), cleaned.alias("cleaned"))


def _probe_with_shuffle(
    documents: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Probe with a salted cogroup, replicating shards by load so hot keys can't overload a task."""
    baseline_probes = lit(index.hits) / _shards_in_tier(index.shard_counts)
    n_replicas = ceil((col("hits") + baseline_probes) / PROBES_PER_TASK)
    shards = index.shards.withColumn("copies", n_replicas)
    replicas = shards.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))

    texts = documents.select(*corpus.document_key_columns(), corpus.sanitized_text())
    keys = corpus.map_batches(
        texts, _extract_line_keys, "doc_id long, text_hash long, high long, low long"
    )
    tiers = lit(list(index.shard_counts)).cast("array<long>")
    probes = keys.withColumn("tier", explode(tiers)).withColumns(
        {
            "shard": _shard_of_key(index.shard_counts),
            "origin": xxhash64(*corpus.DOCUMENT_KEY, spark_partition_id()),
        }
    )
    probes = Lookup(shards.select(*_SHARD_KEY, "copies"), _SHARD_KEY).join(probes)
    probes = probes.withColumn("copy", pmod("origin", "copies")).drop(
        "origin", "copies"
    )

    def probe_shard(shard_probes, shard):
        keys = _stack_keys(shard_probes)
        is_common = CountTable(shard.to_pylist()[0])[keys] >= min_documents
        digests = pa.array([key.tobytes() for key in keys[is_common]], pa.binary())
        return (
            shard_probes.filter(is_common)
            .select(["doc_id", "text_hash"])
            .append_column("digest", digests)
        )

    matches = (
        probes.groupBy(*_SHARD_KEY, "copy")
        .cogroup(replicas.groupBy(*_SHARD_KEY, "copy"))
        .applyInArrow(probe_shard, "doc_id long, text_hash long, digest binary")
    )
    common_digests = matches.groupBy(corpus.DOCUMENT_KEY).agg(
        collect_set("digest").alias("common")
    )
    joined = Lookup(common_digests, corpus.DOCUMENT_KEY).join(
        corpus.to_keyed_rows(documents), "left"
    )
    cleaned = corpus.apply_arrow_udf(
        documents.sparkSession,
        _drop_listed_lines,
        _CLEANED_TYPE,
        corpus.sanitized_text(),
        col("common"),
    )
    return joined.select("row", "row.text", "common").select(
        "row", cleaned.alias("cleaned")
    )


def _shards_in_tier(shard_counts: dict[int, int]) -> Column:
    counts = [shard_counts.get(tier, 1) for tier in range(len(TIER_FLOORS))]
    return get(lit(counts), col("tier").cast("int"))


def _shard_of_key(shard_counts: dict[int, int]) -> Column:
    return pmod("high", _shards_in_tier(shard_counts))


def _emit_key_counts(batch: pa.RecordBatch) -> dict:
    """Emit a 1 per distinct line key in each text. Spark sums them map-side before the shuffle."""
    keys = _digests_to_keys(
        [
            key
            for lines in _split_lines(batch["text"])
            for key in set(_hash_lines(lines))
        ]
    )
    return {
        "high": keys[:, 0],
        "low": keys[:, 1],
        "documents": np.ones(len(keys), np.int64),
    }


def _extract_line_keys(batch: pa.RecordBatch) -> dict:
    keys_by_text = [
        _digests_to_keys(set(_hash_lines(lines)))
        for lines in _split_lines(batch["text"])
    ]
    row_indices = np.repeat(range(len(batch)), list(map(len, keys_by_text)))
    keys = np.concatenate(keys_by_text)
    document_keys = {
        name: batch[name].take(row_indices) for name in ("doc_id", "text_hash")
    }
    return {**document_keys, "high": keys[:, 0], "low": keys[:, 1]}


def _build_shard(keys: pa.Table) -> pa.Table:
    counts = keys["documents"].to_numpy()
    shard_key = {name: keys[name][0].as_py() for name in _SHARD_KEY}
    serialized = CountTable.pack(_stack_keys(keys), counts)
    return pa.Table.from_pylist(
        [{**shard_key, "hits": int(counts.sum()), **serialized}]
    )


def _drop_listed_lines(texts: pa.Array, common: pa.Array) -> list[tuple]:
    documents = zip(_split_lines(texts), common.to_pylist())
    return [
        _filter_lines(lines, _hash_lines(lines), set(to_drop or ()))
        for lines, to_drop in documents
    ]


def _filter_lines(
    lines: list[bytes], digests: list[bytes], common: set[bytes]
) -> tuple:
    retained_lines = [
        line for line, digest in zip(lines, digests) if digest not in common
    ]
    return b"\n".join(retained_lines), len(lines), len(lines) - len(retained_lines)


def _split_lines(texts: pa.Array) -> list[list[bytes]]:
    return [text.split(b"\n") for text in texts.cast(pa.large_binary()).to_pylist()]


def _hash_lines(lines: list[bytes]) -> list[bytes]:
    """Return the hash of each line's key, or empty bytes for a blank line."""
    return [key and xxh3_128_digest(key.lower()) for key in map(bytes.strip, lines)]


def _digests_to_keys(digests: Collection[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)


def _stack_keys(keys: pa.Table) -> np.ndarray:
    return np.column_stack([keys["high"].to_numpy(), keys["low"].to_numpy()])
