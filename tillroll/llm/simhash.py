"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. Each is indexed
by its masked value in every part of a pigeonhole plan, and probes the values within that part's
threshold. Candidate pairs are verified on all 64 bits in the task that generates them, and each
task emits only a spanning forest of the resulting edges.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillroll.functions.columns import deterministic_uniform
from tillroll.llm import corpus
from tillroll.llm.arrays import concat_ranges, slice_by_weight, rebatch_by_key
from tillroll.llm.pigeonhole import BITS, Part, plan_search
from tillroll.operators.components import connected_components
from tillroll.operators.joins import Lookup, find_hot_keys
from tillroll.operators.ranking import first_per_group
from tillroll.sources.tables import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Number of fingerprints sampled to plan the search. Affects its cost, never its result.
PLANNING_SAMPLE = 1_500
# Skewed cells are split into tiles of about this many indexed fingerprints by this many probes.
TILE_SIDE = 2_048

_PAIR_BATCH_SIZE = 1 << 19
# Small enough for the per-bit counts to fit in 16-bit integers.
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed fingerprint of the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer words than a
    shingle is treated as one shingle, and a text with no words has the fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[shift:] for shift in range(width)]))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components of pairs within Hamming distance ``max_distance``.

    For every row, returns ``doc_id``, ``text_hash``, the ``fingerprint`` as a signed long,
    ``component_id`` (the group's smallest ``doc_id``) and ``is_first``, which flags that document.

    Null and empty texts have the fingerprint 0 and are matched like any other. Texts are never
    truncated. Null ids sort last. Rows that share an id are matched on text alone; within a group
    the smaller text hash breaks the tie, and duplicate rows get identical results. Other columns
    are ignored, and empty input produces empty output.
    """

    def compute_fingerprints(texts):
        return [
            simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]

    spark = documents.sparkSession
    fingerprint = corpus.apply_arrow_udf(
        spark, compute_fingerprints, "long", corpus.sanitized_text()
    )
    hashed_df = stage(
        documents.select(
            *corpus.document_key_columns(), fingerprint.alias("fingerprint")
        ),
        "simhash",
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), *corpus.DOCUMENT_KEY)
    distinct_df = stage(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "fingerprints",
    )

    edges_df = link_fingerprints(distinct_df.select("fingerprint"), max_distance)
    roots_df = connected_components(edges_df).toDF("fingerprint", "root")
    members_df = distinct_df.join(roots_df, "fingerprint", "left")
    members_df = members_df.withColumn("root", coalesce("root", "fingerprint"))
    canonical_lookup = Lookup(
        members_df.groupBy("root").agg(F.min("first").alias("first")), ["root"]
    )
    label_lookup = Lookup(
        canonical_lookup.join(members_df.drop("first")).drop("root"), ["fingerprint"]
    )
    return label_lookup.join(hashed_df).select(
        *corpus.DOCUMENT_KEY,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        sort_key.eqNullSafe(col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each group from ``near_duplicate_groups``, with all its columns.

    If several rows share that id and text, the tie is broken by their other columns, compared as
    JSON. Only tied rows are ranked.
    """
    groups_df = near_duplicate_groups(documents, shingle_words, max_distance)
    groups_df = stage(
        groups_df.select(*corpus.DOCUMENT_KEY, "is_first"), "simhash-groups"
    )
    canonical_df = groups_df.filter("is_first").groupBy(corpus.DOCUMENT_KEY).count()
    canonical_lookup = Lookup(
        canonical_df, corpus.DOCUMENT_KEY, repeated=count_if(col("count") > 1)
    )
    # The groups have the same join keys as the documents, so using them avoids rescanning the texts.
    (hot_keys,) = find_hot_keys(groups_df, [canonical_lookup])
    deduped_df = canonical_lookup.join(
        corpus.to_keyed_rows(documents), hot_keys=hot_keys
    )
    if canonical_lookup.measured["repeated"]:
        resolved_ties_df = first_per_group(
            deduped_df.filter("count > 1"), corpus.DOCUMENT_KEY, [to_json("row")]
        )
        deduped_df = deduped_df.filter("count = 1").union(resolved_ties_df)
    return deduped_df.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    plan: list[Part] | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all close pairs."""
    if plan is None:
        num_fingerprints = fingerprints.count()
        sample_df = fingerprints.filter(
            deterministic_uniform("fingerprint") * num_fingerprints <= PLANNING_SAMPLE
        )
        sample = np.array([row[0] for row in sample_df.take(PLANNING_SAMPLE)], np.int64)
        plan = plan_search(sample.view(np.uint64), num_fingerprints, max_distance)

    def verify_candidates(batches):
        for batch in rebatch_by_key(batches, "tile"):
            forest = np.empty((2, 0), np.int64)
            for edges in _find_close_pairs(batch, max_distance):
                forest = spanning_forest(np.hstack([forest, edges]))
            yield pa.record_batch({"one": forest[0], "other": forest[1]})

    tiles_df = _tile_skewed_cells(_generate_probes(fingerprints, plan), tile_side)
    sorted_df = tiles_df.repartition("tile").sortWithinPartitions("tile")
    return sorted_df.mapInArrow(verify_candidates, "one long, other long")


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Link each node to its component's smallest node. Input and output are 2 x N edge arrays."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[parent]])[:, nodes != nodes[parent]]


def _generate_probes(fingerprints: DataFrame, plan: list[Part]) -> DataFrame:
    """Emit a row for each ``cell`` that a fingerprint is indexed in (``stored``) or probes.

    Of two different masked values, only the greater probes the other, which is enough to find the
    pair.
    """
    probe_specs = [(part.mask, 0, True) for part in plan if part.threshold >= 0]
    probe_specs += [(part.mask, flip, False) for part in plan for flip in part.flips()]
    specs_sql = ", ".join(
        f"({_long_literal(mask)}, {_long_literal(flip)}, {is_stored})"
        for mask, flip, is_stored in probe_specs
    )
    exploded_df = fingerprints.selectExpr(
        "*", f"inline(array({specs_sql})) AS (mask, flip, stored)"
    )
    masked_value = col("fingerprint").bitwiseAND(col("mask"))
    probe_value = masked_value.bitwiseXOR(col("flip"))
    cell = xxhash64("mask", probe_value).alias("cell")
    return exploded_df.filter(probe_value <= masked_value).select(
        cell, "stored", "fingerprint"
    )


def _tile_skewed_cells(probes: DataFrame, tile_side: int) -> DataFrame:
    """Tile skewed cells, replicating stored fingerprints across a row and probes down a column."""
    grid_sizes_df = probes.groupBy("cell").agg(
        ceil(count_if("stored") / tile_side).alias("height"),
        ceil(count_if(~col("stored")) / tile_side).alias("width"),
    )
    joined_df = Lookup(grid_sizes_df.filter("height > 1 OR width > 1"), ["cell"]).join(
        probes, "left"
    )
    height, width = (greatest(name, lit(1)) for name in ("height", "width"))
    is_stored = col("stored")
    salt = xxhash64("fingerprint")
    num_replicas = when(is_stored, width).otherwise(height)
    replicated_df = joined_df.withColumn(
        "copy", explode(sequence(lit(0), num_replicas - 1))
    )
    tile_row = when(is_stored, pmod(salt, height)).otherwise(col("copy"))
    tile_column = when(is_stored, col("copy")).otherwise(pmod(salt, width))
    return replicated_df.select(
        xxhash64("cell", tile_row, tile_column).alias("tile"), "stored", "fingerprint"
    )


def _find_close_pairs(batch: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    """Compare each probe with its tile's stored fingerprints in bounded chunks; yield close pairs."""
    tiles = batch["tile"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    is_stored = batch["stored"].to_numpy(zero_copy_only=False)
    stored = fingerprints[is_stored]
    probes = fingerprints[~is_stored]
    starts = np.searchsorted(tiles[is_stored], tiles[~is_stored], "left")
    counts = np.searchsorted(tiles[is_stored], tiles[~is_stored], "right") - starts
    for chunk in slice_by_weight(counts, _PAIR_BATCH_SIZE):
        left = np.repeat(probes[chunk], counts[chunk])
        right = stored[concat_ranges(starts[chunk], counts[chunk])]
        distance = np.bitwise_count((left ^ right).view(np.uint64))
        is_close = (distance > 0) & (distance <= max_distance)
        yield np.stack([left[is_close], right[is_close]])


def _long_literal(bits: int) -> str:
    """Format a 64-bit pattern as a signed SQL long literal."""
    return f"{np.uint64(bits).astype(np.int64)}L"
