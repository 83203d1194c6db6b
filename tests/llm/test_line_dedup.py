"""Tests for the perfect hash, and for line deduplication against a brute-force reference."""

import random

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import documents
from tests.plans import plan_operators
from tillroll.llm import line_dedup
from tillroll.llm.line_dedup import drop_common_lines, index_lines, without_common_lines
from tillroll.llm.perfect_hash import CountTable, PerfectHash

BROADCAST_AND_SHUFFLE = pytest.mark.parametrize(
    "limit", [1 << 20, 0], ids=["in place", "at the shards"]
)


def random_keys(count, seed):
    return np.random.default_rng(seed).integers(-(2**63), 2**63, (count, 2))


@pytest.mark.parametrize("count", [1, 2, 63, 20_000])
def test_perfect_hash_is_minimal_and_uses_few_bits_per_key(count):
    keys = random_keys(count, seed=1)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash(keys)) == list(range(count))
    assert perfect_hash.levels.sum() <= 4 * count + 256


@pytest.mark.parametrize("largest", [255, 256, 2**40])
def test_count_table_returns_stored_counts_and_zero_for_unknown_keys(largest):
    keys = random_keys(5_000, seed=1)
    counts = np.append(np.arange(4_999) % 200 + 1, largest)
    table = CountTable(CountTable.pack(keys, counts))
    assert (table[keys] == counts).all() and not table[
        random_keys(50_000, seed=2)
    ].any()


def test_drops_lines_shared_by_ten_documents_without_a_join(spark):
    texts = [f"own {n}\n\t Menu\r\n\nMENU\nÉ\nnine\nnine" for n in range(9)] + [
        "menu\n\né\n"
    ]
    result_df = drop_common_lines(documents(spark, enumerate(texts)))
    rows = sorted(result_df.collect())
    assert rows[0][1:] == ("own 0\n\nÉ\nnine\nnine", 7, 2) and rows[9][1:] == (
        "\né\n",
        4,
        1,
    )
    assert not [name for name in plan_operators(result_df) if "Join" in name]


@BROADCAST_AND_SHUFFLE
def test_sharded_index_is_reusable_across_thresholds(
    spark, as_if_large, monkeypatch, limit
):
    monkeypatch.setattr(line_dedup, "MAX_SHARD_KEYS", 20)
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 200)
    rng = random.Random(1)
    texts = [
        "\n".join(f"line {int(rng.paretovariate(0.3))}" for _ in range(12))
        for _ in range(150)
    ]
    docs = documents(spark, enumerate(texts))
    index = index_lines(docs)
    assert min(index.shard_counts.values()) > 1
    for threshold in 1, 3, 10:
        result_df = drop_common_lines(docs, threshold, index, max_broadcast_bytes=limit)
        expected = brute_force.remove_common_lines(texts, threshold)
        assert [row[1:] for row in sorted(result_df.collect())] == expected


@BROADCAST_AND_SHUFFLE
def test_each_edge_case_row_counts_as_a_document(odd_documents, odd_rows, limit):
    result_df = drop_common_lines(odd_documents, 4, max_broadcast_bytes=limit)
    expected = brute_force.remove_common_lines([text for _, text in odd_rows], 4)
    assert_same_rows(
        result_df.select("row.doc_id", "text", "n_lines", "n_dropped").collect(),
        [(doc_id, *values) for (doc_id, _), values in zip(odd_rows, expected)],
    )


def test_preserves_schema_and_updates_n_chars(spark):
    rows = [(9, 1, "both\né", "x"), (None, 2, "both", None)]
    docs = documents(
        spark, rows, "n_chars bigint, doc_id bigint, text string, row string"
    )
    cleaned_df = without_common_lines(docs, 2)
    assert cleaned_df.dtypes == docs.dtypes
    assert_same_rows(cleaned_df.collect(), [(1, 1, "é", "x"), (0, 2, "", None)])
