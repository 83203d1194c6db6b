"""Pack documents into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a remaining gap of g tokens. Each piece is placed to
minimise the sum of all N(g)^2, which keeps a variety of gap sizes for later pieces to fill exactly.
See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    crc32,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.llm import corpus
from tillroll.llm.arrays import build_binary_array, offsets, concat_ranges
from tillroll.llm.tokenizing import Tokenization
from tillroll.scratch import new_scratch_folder

SEQUENCE_TOKENS = 2_048
# Pieces are packed in independent groups of about this size; each group wastes about one sequence.
PIECES_PER_GROUP = 40_000


def pack_documents(
    documents: DataFrame,
    tokenization: Tokenization,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full pieces and a remainder. Returns one
    row per piece with ``doc_id``, ``piece``, its ``start`` in the document, ``length``,
    ``ids_crc32``, ``sequence_id``, its ``offset`` in the sequence and ``ids`` as little-endian
    unsigned 32-bit integers. Only lengths are shuffled to compute the assignments.

    A null or empty text encodes to just the end token. Every row is packed, even if its id is null
    or duplicated. Pieces of equal length are placed in read order. Other columns are ignored. Empty
    input gives an empty result.
    """
    scratch_path = new_scratch_folder(documents.sparkSession, "pieces")
    tokenized = _tokenize_and_split(documents, tokenization, capacity)
    tokenized = tokenized.withColumns(
        {"ids_crc32": crc32("ids"), "key": monotonically_increasing_id()}
    )
    tokenized.write.parquet(scratch_path, compression="zstd")
    pieces = documents.sparkSession.read.schema(tokenized.schema).parquet(scratch_path)

    def pack_group(group):
        group = group.sort_by("key")
        local_ids, piece_offsets = sum_of_squares_packing(
            group["length"].to_numpy(), capacity
        )
        global_ids = local_ids * group_count + group["group"].to_numpy()
        return pa.table(
            {"key": group["key"], "sequence_id": global_ids, "offset": piece_offsets}
        )

    group_count = max(math.ceil(pieces.count() / group_pieces), 1)
    lengths = pieces.select(
        "key", "length", pmod(xxhash64("key"), group_count).alias("group")
    )
    assignments = lengths.groupBy("group").applyInArrow(
        pack_group, "key long, sequence_id long, offset long"
    )
    return pieces.join(assignments.hint("shuffle_hash"), "key").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def sum_of_squares_packing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence id and its offset in that sequence.

    Runs two strategies and returns the packing with fewer sequences. Packing in input order, with a
    new sequence always an option, works best with few distinct lengths. Packing longest first, with
    a new sequence only when nothing fits, works best with many. Ties between gaps go to the
    tightest fit.
    """
    input_order = _pack_in_order(
        lengths, np.arange(len(lengths)), capacity, may_open=True
    )
    longest_first = _pack_in_order(
        lengths, np.argsort(-lengths, stable=True), capacity, may_open=False
    )
    return min(
        input_order, longest_first, key=lambda packing: packing[0].max(initial=0)
    )


def _pack_in_order(
    lengths: np.ndarray, order: np.ndarray, capacity: int, may_open: bool
) -> tuple[np.ndarray, np.ndarray]:
    sequence_ids, piece_offsets = np.zeros((2, len(lengths)), np.int64)
    gap_counts = np.zeros(capacity, np.int64)
    sequences_by_gap = defaultdict(list)
    n_sequences = 0
    for piece in order.tolist():
        length = int(lengths[piece])
        gap = _best_gap(gap_counts, length, may_open)
        if gap == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
        sequence_ids[piece], piece_offsets[piece] = sequence_id, capacity - gap
    return sequence_ids, piece_offsets


def _best_gap(gap_counts: np.ndarray, length: int, may_open: bool) -> int:
    """Return the gap that minimises the sum of squares, or the capacity to open a new sequence."""
    capacity = len(gap_counts)
    (remainders,) = (gap_counts[length:] > 0).nonzero()
    if not len(remainders):
        return capacity
    # Removing a gap changes the sum by 1 - 2N, adding one by 2N + 1; a full sequence adds no gap.
    deltas = (
        2 * (gap_counts[remainders] - gap_counts[length:][remainders])
        + 1
        + (remainders > 0)
    )
    best = deltas.argmin()
    if may_open and 2 * gap_counts[capacity - length] + 1 < deltas[best]:
        return capacity
    return int(remainders[best]) + length


def _tokenize_and_split(
    documents: DataFrame, tokenization: Tokenization, capacity: int
) -> DataFrame:
    get_encoder = tokenization.distribute(documents.sparkSession)

    def split_batch(batch):
        token_ids, bounds = get_encoder().encode(batch["text"])
        n_tokens = np.diff(bounds)
        n_pieces = -(-n_tokens // capacity)
        row_indices = np.repeat(np.arange(len(batch)), n_pieces)
        piece = concat_ranges(0 * n_pieces, n_pieces)
        lengths = np.minimum(n_tokens[row_indices] - piece * capacity, capacity)
        return {
            "doc_id": batch["doc_id"].take(row_indices),
            "piece": piece,
            "start": piece * capacity,
            "length": lengths,
            "ids": build_binary_array(token_ids, offsets(lengths)),
        }

    texts = documents.select(corpus.document_id(), corpus.sanitized_text())
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return corpus.map_batches(texts, split_batch, schema)
