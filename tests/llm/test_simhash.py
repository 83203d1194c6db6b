"""Tests that SimHash groups match a brute-force pairwise comparison under any search plan."""

import random
from itertools import product
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import documents, generate_text, words
from tillroll.llm.pigeonhole import (
    Part,
    allocate_thresholds,
    group_correlated_bits,
    plan_search,
)
from tillroll.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    simhash,
)
from tillroll.operators.ranking import first_per_group

MIXED_THRESHOLD_PLAN = [
    Part(tuple(range(start_bit, 64, 3)), t) for start_bit, t in enumerate([2, -1, 1])
]


def are_close(one, other):
    return ((one ^ other) % 2**64).bit_count() <= 4


def random_fingerprints(count):
    return np.random.default_rng(1).integers(2**64, size=count, dtype=np.uint64)


@settings(deadline=None)
@given(st.text("aAbÉé \n\v\xa0\U0001f600", max_size=30))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode()) % 2**64 == brute_force.fingerprint(text)


def test_threshold_allocation_minimizes_cost_under_sum_constraint():
    costs = np.random.default_rng(2).random((3, 6)).cumsum(axis=1) ** 2
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    expected = min(
        valid_allocations,
        key=lambda allocation: sum(costs[n, t + 1] for n, t in enumerate(allocation)),
    )
    assert allocate_thresholds(costs.tolist(), 4)[1] == expected


def test_correlated_bits_are_grouped_in_lowest_threshold_part():
    correlated_bits = tuple(range(1, 64, 4))
    mask, sample = sum(1 << bit for bit in correlated_bits), random_fingerprints(500)
    sample = np.where(sample & 2, sample | mask, sample & ~np.uint64(mask))
    assert correlated_bits in group_correlated_bits(sample, 4)
    (correlated_part,) = [
        part
        for part in plan_search(sample, 10**6, 4)
        if set(correlated_bits) <= set(part.bits)
    ]
    assert correlated_part.threshold == min(
        part.threshold for part in plan_search(sample, 10**6, 4)
    )


@pytest.mark.parametrize(("population", "parts"), [(10**4, 4), (10**8, 3), (10**11, 2)])
def test_larger_populations_use_fewer_and_wider_parts(population, parts):
    plan = plan_search(random_fingerprints(300), population, 4)
    assert len(plan) == parts and sum(part.threshold + 1 for part in plan) == 5
    assert sorted(bit for part in plan for bit in part.bits) == list(range(64))


@pytest.mark.parametrize(
    ("plan", "tile_side"), [(None, 2_048), (None, 4), (MIXED_THRESHOLD_PLAN, 4)]
)
def test_connected_components_match_brute_force(spark, configure, plan, tile_side):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng = random.Random(3)
    fingerprints = [0, -1, -(2**63), *random_fingerprints(5).view(np.int64).tolist()]
    for _ in range(300):
        flipped_bits = rng.sample(range(63), rng.choice([1, 4, 4, 5]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    nodes = set(fingerprints)
    df = documents(spark, zip(nodes), "fingerprint bigint")
    edges = set(map(frozenset, link_fingerprints(df, 4, plan, tile_side).collect()))
    actual = brute_force.connected_components(
        nodes, lambda one, other: frozenset([one, other]) in edges
    )
    assert actual == brute_force.connected_components(nodes, are_close)


def test_near_duplicates_are_grouped_transitively(spark):
    tokens = words("chain", 400)
    rows = [(n, generate_text(n)) for n in range(5)]
    for step in range(40):
        tokens[step * 10] = "edited"
        rows.append((100 - step, " ".join(tokens)))
    fingerprints = {doc_id: brute_force.fingerprint(text) for doc_id, text in rows}
    expected = brute_force.connected_components(
        fingerprints, lambda a, b: are_close(fingerprints[a], fingerprints[b])
    )
    groups_df = near_duplicate_groups(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert dict(groups_df.collect()) == expected
    assert any(
        not are_close(fingerprints[doc_id], fingerprints[root])
        for doc_id, root in expected.items()
    )


def test_tie_breaking_only_ranks_rows_with_duplicate_id_and_text(spark):
    unique_rows = [(n, generate_text(n), "web") for n in range(1, 20)]
    duplicate_rows = [(0, generate_text(0), "web"), (0, generate_text(0), "books")]
    df = documents(
        spark, unique_rows + duplicate_rows, "doc_id bigint, text string, source string"
    )
    with patch(
        "tillroll.llm.simhash.first_per_group", wraps=first_per_group
    ) as ranking_spy:
        assert_same_rows(
            drop_near_duplicates(df).collect(), [*unique_rows, duplicate_rows[1]]
        )
    assert ranking_spy.call_args.args[0].count() == len(duplicate_rows)


def test_edge_case_rows_are_deduplicated_to_one_per_group(
    as_if_large, odd_documents, odd_rows
):
    groups = near_duplicate_groups(odd_documents).collect()
    expected = [(doc_id, brute_force.fingerprint(text)) for doc_id, text in odd_rows]
    assert_same_rows(
        [(row.doc_id, row.fingerprint % 2**64) for row in groups], expected
    )
    assert all(row.component_id == 1 for row in groups if not row.fingerprint)

    rows = sorted(
        odd_documents.collect(), key=lambda row: (row.doc_id is None, row.doc_id)
    )
    fingerprints = [brute_force.fingerprint(row.text) for row in rows]
    roots = brute_force.connected_components(
        range(len(rows)), lambda a, b: are_close(fingerprints[a], fingerprints[b])
    )
    expected_rows = [rows[root] for root in set(roots.values())]
    assert_same_rows(drop_near_duplicates(odd_documents).collect(), expected_rows)
