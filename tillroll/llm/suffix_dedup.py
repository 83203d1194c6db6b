"""Remove passages duplicated from earlier documents, using a distributed suffix array.

Suffixes are range-partitioned by their leading bytes into equal-sized buckets, using sampled
splitters. Each bucket is sorted by one task, which makes duplicates adjacent. A frequent prefix
spans as many buckets as it fills, so the first and last prefix of every bucket are compared across
buckets afterwards. Bytes are compared rather than hashes, so the result is exact.

Based on Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    monotonically_increasing_id,
    octet_length,
    shiftleft,
    spark_partition_id,
)

from tillroll.llm import corpus
from tillroll.llm.arrays import build_binary_array, groups
from tillroll.llm.suffixes import (
    MAX_LENGTH,
    RANGE_KEY_DTYPE,
    SEED_BYTES,
    Suffixes,
    anchored_suffixes,
    find_repeated_windows,
    sort_and_split_duplicates,
)
from tillroll.operators.joins import Lookup
from tillroll.session import MAX_SHUFFLE_PARTITIONS
from tillroll.sources.tables import stage

MIN_REPEAT_BYTES = 50
# Sorting uses about 700 bytes of worker memory per suffix.
BUCKET_SUFFIXES = 200_000
SAMPLES_PER_BUCKET = 64
# Caps the broadcast splitters at about 100 MB. Beyond 14 TB of text the buckets grow instead,
# reaching 1 GB of memory at 100 TB.
MAX_BUCKETS = 4_000_000
# Above this fan-out, blocks get so small that partitioning in two passes is cheaper.
MAX_FAN_OUT = 16_384

_IDS_PER_PARTITION = 1 << 33
_DOCUMENT_KEY = ["doc_id", "variant"]
_BLOCK_SCHEMA = "bucket long, places binary, content binary"
_MATCH_SCHEMA = "doc_id long, variant long, start int, end int, window binary"
_REMOVAL_RESULT_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_passages(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove every ``length``-byte window that also occurs under a smaller ``doc_id``.

    For every row, returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start`` and
    ``end`` in UTF-8 bytes, end exclusive), the remaining bytes as ``kept``, and their decoded
    ``text``, with U+FFFD where a removal split a character. Duplicates are detected on the original
    input and never cross document boundaries.

    Null texts are treated as empty, and texts are never truncated. Rows that share an id are not
    deduplicated against each other, so duplicate rows get identical results. A row with a null id
    cannot be ordered: it is left intact and causes no removals. Other columns are ignored, and
    empty input produces empty output.
    """
    if not SEED_BYTES <= length <= MAX_LENGTH:
        raise ValueError(f"length must be from {SEED_BYTES} to {MAX_LENGTH} bytes")
    spark = documents.sparkSession
    corpus.configure_arrow_batch_size(spark)
    keyed_df, distinct_df = _assign_variants(
        documents.select(corpus.document_id(), corpus.sanitized_text())
    )
    with corpus.transient_shuffles(spark):
        bucket_matches_df = _find_bucket_matches(
            distinct_df.filter("doc_id IS NOT NULL"), length, bucket_suffixes
        )
        matches_df = stage(bucket_matches_df, "suffix-findings")

    duplicates_df = matches_df.filter("window IS NULL").unionByName(
        _find_cross_bucket_duplicates(matches_df)
    )
    packed_span = shiftleft(col("start").cast("long"), 32) + col("end")
    spans_df = duplicates_df.groupBy(_DOCUMENT_KEY).agg(
        collect_list(packed_span).alias("stretches")
    )
    removal_result = corpus.apply_arrow_udf(
        spark,
        _remove_spans_batch,
        _REMOVAL_RESULT_SCHEMA,
        col("text"),
        col("stretches"),
    )
    joined_df = keyed_df.join(spans_df.hint("merge"), _DOCUMENT_KEY, "left")
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    result_df = joined_df.select("doc_id", n_bytes, removal_result.alias("cut")).select(
        "doc_id", "n_bytes", "cut.*"
    )
    return result_df.withColumn("text", corpus.sanitized_text("kept"))


def _assign_variants(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add a ``variant`` to distinguish texts sharing an id; return all rows and distinct rows.

    The variant is 0 for unique ids, so it compresses away in the packed suffixes.
    """
    duplicate_ids_df = texts.groupBy("doc_id").count().filter("count > 1")
    duplicate_lookup = Lookup(duplicate_ids_df, ["doc_id"], ids=F.count("*"))
    if not duplicate_lookup.measured["ids"]:
        keyed_df = texts.selectExpr("doc_id", "0L AS variant", "text")
        return keyed_df, keyed_df
    variant_expr = "if(count IS NULL, 0, xxhash64(text) | 1) AS variant"
    keyed_df = duplicate_lookup.join(texts, "left").selectExpr(
        "doc_id", variant_expr, "text"
    )
    return keyed_df, keyed_df.filter("variant = 0").union(
        keyed_df.filter("variant != 0").distinct()
    )


def _find_bucket_matches(
    texts: DataFrame, length: int, bucket_suffixes: int
) -> DataFrame:
    """Find duplicate spans within each bucket, plus cross-bucket candidates with ``window`` set."""
    splitters = _sample_range_boundaries(texts, length, bucket_suffixes)
    partition_fn = partial(
        _partition_suffixes,
        texts.sparkSession.sparkContext.broadcast(splitters),
        2 * bucket_suffixes,
    )
    num_partitions = min(len(splitters) + 1, MAX_SHUFFLE_PARTITIONS)

    def unpack_blocks(blocks: pa.RecordBatch | pa.Table) -> Suffixes:
        return Suffixes.unpack(
            blocks["places"].to_pylist(), blocks["content"].to_pylist(), length
        )

    def search_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_bucket(
            *sort_and_split_duplicates(unpack_blocks(pa.Table.from_batches(blocks)))
        )

    stride = 1 if len(splitters) < MAX_FAN_OUT else math.isqrt(len(splitters))
    extract_suffixes = partial(anchored_suffixes, length=length)
    blocks_df = texts.mapInArrow(
        partial(partition_fn, extract_suffixes, stride), _BLOCK_SCHEMA
    )
    if stride > 1:
        salted_df = blocks_df.withColumn("share", spark_partition_id() % stride)
        coarse_df = salted_df.repartition(
            num_partitions, "bucket", "share"
        ).sortWithinPartitions("bucket")
        blocks_df = coarse_df.mapInArrow(
            partial(partition_fn, lambda batch: [unpack_blocks(batch)], 1),
            _BLOCK_SCHEMA,
        )
    blocks_df = blocks_df.withColumn(
        "task", (col("bucket") % num_partitions).cast("int")
    )
    buckets = blocks_df.repartitionById(num_partitions, "task").groupBy(
        "task", "bucket"
    )
    return buckets.applyInArrow(search_blocks, _MATCH_SCHEMA)


def _sample_range_boundaries(
    texts: DataFrame, length: int, bucket_suffixes: int
) -> np.ndarray:
    """Pick evenly spaced keys from a sorted suffix sample, giving at least one bucket per core."""
    sample_interval = max(bucket_suffixes // SAMPLES_PER_BUCKET, 1)

    def sample_keys(batch):
        keys = []
        for suffixes in anchored_suffixes(batch, length):
            sampled_rows = np.flatnonzero(
                suffixes.place_hashes() % sample_interval == 0
            )
            keys += suffixes[sampled_rows].range_keys().tolist()
        return {"key": keys}

    sample_df = stage(
        corpus.map_batches(texts, sample_keys, "key binary"), "suffix-sample"
    )
    sample_size = sample_df.count()
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    spacing = max(
        min(bucket_suffixes // sample_interval, sample_size // num_cores),
        sample_size // MAX_BUCKETS + 1,
    )
    # Always take the first key of each sorted partition, so small partitions don't widen the gaps.
    index_in_partition = monotonically_increasing_id() % _IDS_PER_PARTITION
    boundaries_df = sample_df.orderBy("key").filter(index_in_partition % spacing == 0)
    return np.sort(
        np.array(boundaries_df.toArrow()["key"].to_pylist(), RANGE_KEY_DTYPE)
    )


def _partition_suffixes(
    splitters: Broadcast,
    at_once: int,
    read: Callable[[pa.RecordBatch], Iterable[Suffixes]],
    stride: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Range-partition the suffixes from ``read``, packing one block per ``stride`` buckets."""
    compressor = zstandard.ZstdCompressor(level=1)
    for suffixes in _rebatch_suffixes(
        (chunk for batch in batches for chunk in read(batch)), at_once
    ):
        buckets = np.searchsorted(splitters.value, suffixes.range_keys()) // stride
        blocks = [
            (bucket, *suffixes[rows].pack(compressor))
            for bucket, rows in groups(buckets)
        ]
        yield pa.record_batch(dict(zip(["bucket", "places", "content"], zip(*blocks))))


def _rebatch_suffixes(chunks: Iterable[Suffixes], size: int) -> Iterator[Suffixes]:
    """Combine suffixes into batches of about ``size``, since larger blocks compress better."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk)
        if count >= size:
            batch = Suffixes.concatenate(buffer)
            buffer = []
            count = 0
            yield batch
    if count:
        yield Suffixes.concatenate(buffer)


def _search_bucket(
    sorted_suffixes: Suffixes, duplicates: np.ndarray
) -> Iterator[pa.RecordBatch]:
    yield _build_match_batch(duplicates, duplicates["before"], duplicates["after"])

    # Every window of a suffix contains its anchor, so its duplicate windows form a single span.
    is_duplicate = find_repeated_windows(sorted_suffixes)
    rows = np.flatnonzero(is_duplicate.any(axis=0))
    before = sorted_suffixes.reach - is_duplicate[::-1, rows].argmax(axis=0)
    after = sorted_suffixes.length - is_duplicate[:, rows].argmax(axis=0)
    yield _build_match_batch(sorted_suffixes.places[rows], before, after)

    seeds = (
        np.ascontiguousarray(sorted_suffixes.forward[:, :SEED_BYTES])
        .view(f"S{SEED_BYTES}")
        .ravel()
    )
    rows = np.flatnonzero((seeds == seeds[0]) | (seeds == seeds[-1]))
    boundary_suffixes = sorted_suffixes[rows]
    length = sorted_suffixes.length
    for anchor_offset in range(sorted_suffixes.reach + 1):
        candidates = boundary_suffixes[
            np.flatnonzero(
                boundary_suffixes.has_window(anchor_offset)
                & ~is_duplicate[anchor_offset, rows]
            )
        ]
        if len(candidates):
            content = candidates.content[:, sorted_suffixes.reach - anchor_offset :][
                :, :length
            ].ravel()
            windows = build_binary_array(
                content, np.arange(len(candidates) + 1) * length
            )
            yield _build_match_batch(
                candidates.places, anchor_offset, length - anchor_offset, windows
            )


def _build_match_batch(
    locations: np.ndarray, before, after, windows: pa.Array | None = None
) -> pa.RecordBatch:
    """Build a record batch with the byte span ``[anchor - before, anchor + after)`` per location."""
    return pa.record_batch(
        {
            "doc_id": locations["doc_id"].copy(),
            "variant": locations["variant"].copy(),
            "start": (locations["anchor"] - before).astype(np.int32),
            "end": (locations["anchor"] + after).astype(np.int32),
            "window": (pa.nulls(len(locations)) if windows is None else windows).cast(
                pa.binary()
            ),
        }
    )


def _find_cross_bucket_duplicates(matches: DataFrame) -> DataFrame:
    """Find windows that are first in their bucket but occur earlier in a neighbouring bucket."""
    candidates_df = matches.filter("window IS NOT NULL")
    id_ranges_df = candidates_df.groupBy("window").agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    shared_windows_df = candidates_df.join(
        id_ranges_df.filter("earliest < latest"), "window"
    )
    return shared_windows_df.filter("doc_id > earliest").drop("earliest", "latest")


def _remove_spans_batch(texts: pa.Array, stretches: pa.Array) -> list[tuple]:
    return [
        (
            _remove_spans(text, np.sort(packed_spans.values.to_numpy()))
            if packed_spans.is_valid
            else ([], text)
        )
        for text, packed_spans in zip(
            texts.cast(pa.large_binary()).to_pylist(), stretches
        )
    ]


def _remove_spans(text: bytes, stretches: np.ndarray) -> tuple[list, bytes]:
    """Merge sorted, packed spans that are adjacent or overlap, and remove them from the text."""
    starts, ends = stretches >> 32, np.maximum.accumulate(stretches & 0xFFFFFFFF)
    is_boundary = np.concatenate(([True], starts[1:] > ends[:-1], [True]))
    starts, ends = starts[is_boundary[:-1]].tolist(), ends[is_boundary[1:]].tolist()
    remaining = b"".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
    return list(zip(starts, ends)), remaining
