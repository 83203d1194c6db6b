"""Tests that sparse suffix array deduplication matches a brute-force sliding-window search."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import documents, generate_text
from tillroll.llm import suffix_dedup
from tillroll.llm.suffix_dedup import remove_repeated_passages
from tillroll.llm.suffixes import Suffixes, anchored_suffixes, multikey_quicksort

SHAPES = st.tuples(st.integers(0, 60), st.integers(1, 20))


def assert_matches_brute_force(result_df, input_rows, length=50):
    actual_rows = result_df.collect()
    assert all(
        row.n_bytes == len(row.kept) + sum(end - start for start, end in row.spans)
        for row in actual_rows
    )
    assert all(row.text == row.kept.decode(errors="replace") for row in actual_rows)
    assert_same_rows(
        [
            (row.doc_id, list(map(tuple, row.spans)), bytes(row.kept))
            for row in actual_rows
        ],
        brute_force.remove_duplicate_spans(input_rows, length),
    )


@settings(deadline=None)
@given(arrays(np.uint8, SHAPES, elements=st.sampled_from([0, 1, 255])))
def test_multikey_quicksort_sorts_rows(strings):
    order = multikey_quicksort(strings)
    assert sorted(order) == list(range(len(strings)))
    assert strings[order].tolist() == sorted(strings.tolist())


def test_removes_only_duplicate_spans_of_at_least_50_bytes(spark):
    text = generate_text(1)
    texts = {
        9: f"X{text[:50]}X{text[100:149]}X",
        3: text + text,
        4: text[:25],
        5: text[25:50],
    }
    rows = remove_repeated_passages(documents(spark, texts.items())).collect()
    assert {row.doc_id: row.spans for row in rows} == {
        9: [(1, 51)],
        3: [],
        4: [],
        5: [],
    }


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(50, 200_000), (50, 150), (17, 2_000)]
)
def test_finds_duplicates_within_and_across_buckets(
    spark, monkeypatch, length, bucket_suffixes
):
    monkeypatch.setattr(suffix_dedup, "MAX_FAN_OUT", bucket_suffixes // 20)
    rng = random.Random(length)
    sources = [
        generate_text("shared", 30, "eastern"),
        generate_text("common", 12),
        "a" * 90,
        "ab\0" * 40,
    ]

    def generate_excerpt():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randrange(120)] + rng.choice(["", "x", "yz"])

    rows = [
        (n, "".join(generate_excerpt() for _ in range(4)))
        for n in rng.sample(range(-99, 999), 120)
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), length, bucket_suffixes
    )
    assert_matches_brute_force(result_df, rows, length)


def test_passage_shared_by_all_documents_does_not_skew_buckets(
    spark, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "30"})
    rows = [(n, 0, generate_text("everywhere")[:50]) for n in range(4_000)]
    df = documents(spark, rows, "doc_id bigint, variant bigint, text string")
    boundaries = suffix_dedup._sample_range_boundaries(df, 50, bucket_suffixes=256)
    (batch,) = df.toArrow().combine_chunks().to_batches()
    keys = Suffixes.concatenate(list(anchored_suffixes(batch, 50))).range_keys()
    assert (
        len(keys) == 4_000
        and np.bincount(np.searchsorted(boundaries, keys)).max() < 600
    )


def test_edge_case_rows_are_deduplicated_in_id_order(odd_documents, odd_rows):
    assert_matches_brute_force(remove_repeated_passages(odd_documents), odd_rows)


@pytest.mark.parametrize("length", [15, 256])
def test_rejects_unsupported_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        remove_repeated_passages(documents(spark, []), length)
