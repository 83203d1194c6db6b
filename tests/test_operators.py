"""Test generic operators and column functions against brute-force results."""

import math
import random
import re
from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import accumulate, combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    grouping_id,
    spark_partition_id,
    xxhash64,
)

from tests.clusters import assert_valid_clustering, z_scores
from tests.compare import assert_same_rows
from tests.plans import plan_operators, physical_plan
from tests.tables import INVALID_DATES
from tillroll.functions.amounts import total
from tillroll.functions.dates import calendar_parts
from tillroll.operators import bloom, cubes, joins
from tillroll.operators.baskets import find_frequent_pairs
from tillroll.operators.cleaning import Fences, deduplicate_with_counts, parse_dates
from tillroll.operators.components import connected_components
from tillroll.operators.cubes import cube_distinct_counts
from tillroll.operators.grouped_kmeans import cluster_per_group
from tillroll.operators.joins import Lookup
from tillroll.operators.quantiles import count_values, exact_quantiles
from tillroll.operators.ranking import add_running_totals
from tillroll.operators.sampling import physical_row_id, stratified_sample
from tillroll.plans.customers.rfm import (
    EXACT_FREQUENCY_SETTING,
    select_rfm_output,
    with_rfm_metrics,
)
from tillroll.plans.star import surrogate
from tillroll.plans.star.schema import DIMENSIONS
from tillroll.sources.tables import read_table, save_table, create_small_dataframe

PROBABILITIES = [0, 0.1, 0.25, 0.5, 0.9, 1]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats()), max_size=60))
@example(
    [
        1.0,
        math.nextafter(1.0, 2),
        math.nextafter(1.0, 0),
        1.01,
        -0.0,
        0.0,
        5e-324,
        -5e-324,
    ]
)
@example([math.inf, -math.inf, 1.7e308, 1.71e308, -1.7e308, math.nan])
def test_exact_quantiles_match_sorted_values(spark, values):
    df = create_small_dataframe(spark, [(value,) for value in values], "x double")
    sorted_values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    ranks = [
        max(1, math.ceil(Fraction(str(p)) * len(sorted_values))) for p in PROBABILITIES
    ]
    expected = [sorted_values[rank - 1] if sorted_values else None for rank in ranks]
    assert exact_quantiles(df, {"x": PROBABILITIES}) == {"x": expected}


def test_interpolated_quantiles_match_numpy(spark):
    values = np.random.default_rng(1).lognormal(size=20_000).tolist() + [1.5] * 10_000
    df = create_small_dataframe(spark, [(value,) for value in values], "x double")
    actual = exact_quantiles(df, {"x": PROBABILITIES}, interpolate=True)["x"]
    assert actual == pytest.approx(np.quantile(values, PROBABILITIES), rel=1e-12)


@pytest.mark.parametrize("interpolate", [False, True])
def test_weighted_quantiles_of_value_counts_match_raw_rows(spark, interpolate):
    df = spark.range(5_000).selectExpr(
        "id * id % 97 AS a", "nullif(id % 13, 4) / 8 AS b"
    )
    probabilities = dict.fromkeys("ab", PROBABILITIES)
    weighted = exact_quantiles(
        count_values(df, ["a", "b"]), probabilities, interpolate, weight="count"
    )
    assert weighted == exact_quantiles(df, probabilities, interpolate)


def test_quantiles_reject_string_column(spark):
    with pytest.raises(ValueError, match="code"):
        exact_quantiles(
            create_small_dataframe(spark, [("05408",)], "code string"), {"code": [0.5]}
        )


@pytest.mark.parametrize("keep", [["a", "b", "x"], ["x"], []])
def test_deduplication_compares_all_columns(spark, keep):
    string_pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a,", "b"),
        ("a", ",b"),
        ("A", ""),
        (None, None),
    ]
    rows = [
        (*pair, x)
        for pair in string_pairs
        for x in (0.0, -0.0, math.nan, math.nan, None, None)
    ]
    deduped_df = deduplicate_with_counts(
        create_small_dataframe(spark, rows, "a string, b string, x double"), keep
    )
    assert deduped_df.columns == [*keep, "copies"]
    assert [row.copies for row in deduped_df.collect()] == [2] * (3 * len(string_pairs))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_dates_accepts_only_valid_day_first_dates(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    df = create_small_dataframe(
        spark, [(text,) for text in ["29/02/2024", None, *INVALID_DATES]], "day string"
    )
    parsed_df = parse_dates(df, ["day"])
    assert [row.day for row in parsed_df.collect()] == [date(2024, 2, 29), *[None] * 14]
    assert parse_dates(parsed_df, ["day"], strict=True).collect() == parsed_df.collect()
    with pytest.raises(Exception, match="unreadable date in day"):
        parse_dates(df, ["day"], strict=True).collect()


def test_outlier_bounds_are_inclusive(spark):
    values = [-25.01, -25.0, 95.0, 95.01, math.inf, math.nan, None]
    df = create_small_dataframe(spark, [(x,) for x in values], "x double")
    fences = Fences(20.0, 50.0)
    assert [row.x for row in df.filter(fences.keeps("x")).collect()] == [-25, 95]
    sides = [side for (side,) in df.select(fences.side("x")).collect()]
    assert sides == ["low", None, None, "high", "high", None, None]


def test_total_is_exact_regardless_of_partitioning(spark):
    amounts_df = spark.range(50_000).select(
        ((col("id") * 7919 % 100_003 - 500) / 100).alias("x")
    )
    expected = sum(n * 7919 % 100_003 - 500 for n in range(50_000)) / 100
    assert {
        amounts_df.repartition(n).agg(total("x")).first()[0] for n in (1, 3, 8)
    } == {expected}


def test_iso_week_handles_year_boundaries(spark):
    dates_df = create_small_dataframe(
        spark, [(date(2021, 1, 1),), (date(2024, 12, 31),)], "d date"
    )
    parts = dates_df.select(*calendar_parts("d").values()).collect()
    assert parts == [(2021, 1, 1, 53, 1), (2024, 4, 12, 1, 31)]


def make_high_volume_customer(spark):
    schema = "customer_id string, last_order_date date, lines bigint, sales double"
    return create_small_dataframe(
        spark, [("counter", date(2024, 1, 1), 10**11, 2.0)], schema
    )


def test_frequency_overflow_raises_unless_exact_mode_is_enabled(spark, configure):
    customers_df = with_rfm_metrics(
        make_high_volume_customer(spark), col("last_order_date")
    )
    assert select_rfm_output(customers_df, exact_frequency=True).first() == (
        "counter",
        0,
        10**22,
        2e11,
    )
    with pytest.raises(
        Exception, match=f"{10**22} doesn't fit a bigint: set {EXACT_FREQUENCY_SETTING}"
    ):
        select_rfm_output(customers_df).collect()
    configure({EXACT_FREQUENCY_SETTING: "true"})
    assert select_rfm_output(customers_df).first().frequency == 10**22


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_lookup_matches_null_safe_join(spark, configure, threshold, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    join_key = expr("CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 4 ELSE id END")
    df = spark.range(0, 300, 1, 6).select(join_key.cast("int").alias("key"), "id")
    lookup_rows = [
        (None, "none"),
        (4, "hot"),
        (4, "hot again"),
        (5, "cold"),
        (999, "unused"),
    ]
    lookup_df = create_small_dataframe(spark, lookup_rows, "key bigint, label string")
    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert_same_rows(
        Lookup(lookup_df, ["key"]).join(df, how).collect(), expected_df.collect()
    )


@pytest.mark.parametrize(
    ("key", "wanted"),
    [
        ("CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 4 ELSE id END", "key"),
        (
            "CASE id WHEN 0 THEN double('-0.0') WHEN 7 THEN double('NaN') ELSE id END",
            "abs(key)",
        ),
        ("collate(concat('k', id), 'UTF8_LCASE')", "upper(key)"),
        ("id", "concat('0', key)"),
    ],
    ids=["null and hot", "zero and NaN", "collated", "another type"],
)
def test_filtered_lookup_matches_null_safe_join(spark, configure, key, wanted):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    df = spark.range(0, 900, 1, 3).selectExpr("id", f"{key} AS key")
    lookup_df = df.filter("id % 7 = 0").selectExpr(f"{wanted} AS key")
    lookup = Lookup(lookup_df, ["key"])
    for filter_rows, how in (lookup.matched, "left_semi"), (
        lookup.unmatched,
        "left_anti",
    ):
        expected_df = joins.null_safe_join(df, lookup_df, ["key"], how)
        assert sorted(map(str, filter_rows(df).collect())) == sorted(
            map(str, expected_df.collect())
        )


@pytest.mark.parametrize(
    ("size", "most"), [(bloom.MAX_FILTER_BYTES, 5_450), (1_024, 45_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, size, most
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", size)
    bloom_filter = bloom.BloomFilter(spark.range(0, 50_000, 10), xxhash64("id"), 5_000)
    candidates, absent = (
        [n for (n,) in df.collect()] for df in bloom_filter.split(spark.range(50_000))
    )
    assert sorted(candidates + absent) == list(range(50_000))
    assert all(n % 10 for n in absent) and len(candidates) < most


@pytest.mark.parametrize(
    ("partitions", "line"),
    [(16, "0"), (1, "id")],
    ids=["equal rows", "in one partition"],
)
def test_lookup_distributes_hot_key_across_partitions(
    spark, as_if_large, configure, partitions, line
):
    configure({"spark.sql.shuffle.partitions": "16"})
    df = spark.range(0, 48_000, 1, partitions)
    df = df.selectExpr(f"{line} AS line", "if(id % 3 = 0, 0, id) AS id")
    joined_df = Lookup(spark.range(48_000), ["id"]).join(df)
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 48_000 and max(partition_sizes) < 48_000 / 6


def test_running_totals_accumulate_across_partitions(spark, as_if_large):
    groups = {"large": range(500), None: range(7), "single": [3]}
    rows = [(name, n) for name, numbers in groups.items() for n in numbers]
    random.Random(1).shuffle(rows)
    df = create_small_dataframe(spark, rows, "name string, n int")
    expected = [
        (name, n, running_total, sum(numbers))
        for name, numbers in groups.items()
        for n, running_total in zip(reversed(numbers), accumulate(reversed(numbers)))
    ]
    totals_df = add_running_totals(df, [desc("n")], {"sum": col("n")}, ["name"])
    assert_same_rows(totals_df.collect(), expected)


@pytest.mark.parametrize("block_size", [3, 12, 100])
def test_frequent_pairs_are_exact_for_any_basket_size(spark, block_size):
    rng = random.Random(2)
    baskets = [
        sorted(rng.sample(range(50), size))
        for size in [45, 30, 30, 13, 12, *range(1, 9)]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = find_frequent_pairs(
        create_small_dataframe(spark, rows, "basket int, item int"), block_size
    )
    item_counts = Counter(item for _, item in rows)
    expected = [
        (a, b, n, item_counts[a], item_counts[b], len(baskets))
        for (a, b), n in pair_counts.items()
    ]
    assert_same_rows(pairs_df.collect(), [pair for pair in expected if pair[2] >= 2])


def test_hot_item_pairs_are_distributed_across_partitions(spark, as_if_large):
    baskets_df = spark.range(6_000).selectExpr("id AS basket", "id div 2 + 1 AS usual")
    items_expr = (
        "explode(array(usual, if(usual % 3 = 0, 0, -usual), 1000000 + basket)) AS item"
    )
    pairs_df = find_frequent_pairs(baskets_df.selectExpr("basket", items_expr))
    rows = pairs_df.withColumn("task", spark_partition_id()).collect()
    hot_pair_counts = Counter(row.task for row in rows if row.item_a == 0)
    assert (
        len(rows) == 3_000
        and hot_pair_counts.total() == 1_000
        and max(hot_pair_counts.values()) < 300
    )
    operators = plan_operators(pairs_df.drop("all_baskets"))
    last_generate_index = max(
        i for i, name in enumerate(operators) if name == "Generate"
    )
    assert not [name for name in operators[last_generate_index:] if "Join" in name]


def test_distinct_counts_match_builtin_cube(spark, as_if_large):
    rng = random.Random(4)
    keys = [None, *[0] * 30, *range(60)]
    rows = [(rng.choice(keys), *rng.choices([None, 1, 1, 2], k=3)) for _ in range(200)]
    df = create_small_dataframe(spark, rows, "key int, a int, b int, c int")
    cube = df.dropna(subset="key").cube("a", "b", "c")
    expected_df = cube.agg(
        grouping_id().alias("id"), count_distinct("key").alias("keys")
    )
    result_df = cube_distinct_counts(df, ["a", "b", "c"], "key")
    assert_same_rows(
        result_df.collect(), expected_df.select("id", "a", "b", "c", "keys").collect()
    )


def test_distinct_counts_scale_partition_count_with_input(spark):
    def get_partition_count(num_rows):
        df = spark.range(num_rows).selectExpr(
            "id", *[f"id % 3 AS {dim}" for dim in "abcdefgh"]
        )
        plan = physical_plan(cube_distinct_counts(df, list("abcdefgh"), "id"))
        (num_partitions,) = re.findall(
            r"hashpartitioning\(id#\w+, (\d+)\), REPARTITION_BY_NUM", plan
        )
        return int(num_partitions)

    rows_per_task = cubes.MEMBERS_PER_TASK // 2**8
    cores = spark.sparkContext.defaultParallelism
    assert [get_partition_count(n * cores * rows_per_task) for n in (2, 20)] == [
        2 * cores,
        20 * cores,
    ]


def test_clustering_is_valid_for_large_and_small_groups(spark):
    rng = np.random.default_rng(5)
    groups = {
        "large": z_scores(rng.lognormal(size=(3_000, 2))),
        "small": z_scores(rng.normal(size=(40, 2))),
        "within one cell": z_scores([*rng.normal(size=(300, 2)), (1e6, 1e6)]),
        None: z_scores([(0, 0), (1, 1)] * 100),
    }
    rows = [
        (name, *point) for name, points in groups.items() for point in points.tolist()
    ]
    points = create_small_dataframe(spark, rows, "name string, x double, y double")
    clustered = cluster_per_group(points, "name", ["x", "y"], k=4, seed=1).collect()
    assert len(clustered) == len(rows)
    for name in groups:
        group_rows = [row for row in clustered if row.name == name]
        assert_valid_clustering(
            np.array([row[1:3] for row in group_rows]), [row[3] for row in group_rows]
        )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(3).sample(range(100), 100)
    star = [(499, leaf) for leaf in range(200, 500)]
    edges_df = create_small_dataframe(
        spark, [*zip(chain, chain[1:]), *star, (900, 900)], "a int, b int"
    )
    expected = {node: 0 for node in range(1, 100)} | {
        node: 200 for node in range(201, 500)
    }
    assert_same_rows(connected_components(edges_df).collect(), expected.items())


def test_duplicate_rows_are_sampled_individually(spark, tmp_path):
    df = spark.range(90_000).selectExpr(
        "'all' AS stratum", "if(id % 3 = 0, 0, id) AS id"
    )
    saved_df = save_table(df, str(tmp_path)).withColumn("position", physical_row_id())
    sample_df = stratified_sample(saved_df, ["stratum"], "position", 30, seed=1)
    sample_counts = Counter(row.id for row in sample_df.collect())
    assert sample_counts.total() == 3_000
    assert sample_counts[0] == pytest.approx(1_000, abs=100)


def assert_surrogate_keys_one_to_one(rows, lines_df):
    assert_same_rows([row[:-3] for row in rows], lines_df.collect())
    for name, key in surrogate.SURROGATE_KEYS.items():
        pairs = {
            (row[key], tuple(row[column] for column in DIMENSIONS[name]))
            for row in rows
        }
        keys = {pair[0] for pair in pairs}
        dimension_values = {pair[1] for pair in pairs}
        assert len(pairs) == len(keys) == len(dimension_values) and None not in keys


def test_surrogate_keys_map_one_to_one_to_dimension_values(spark, data_dir):
    rows = surrogate.surrogate_key_star(spark, data_dir).collect()
    assert_surrogate_keys_one_to_one(rows, read_table(spark, data_dir, "order_history"))


def test_surrogate_keys_stay_unique_when_hashes_collide(spark, messy_data, tmp_path):
    lines_df = read_table(spark, messy_data, "order_history")
    tables = surrogate.save_star_with_surrogate_keys(
        lines_df, str(tmp_path), collision_bits=61
    )
    assert_surrogate_keys_one_to_one(surrogate.denormalize(tables).collect(), lines_df)


def test_hot_keys_of_all_dimensions_are_detected_in_one_pass(
    spark, messy_data, as_if_large, tmp_path
):
    lines_df = read_table(spark, messy_data, "order_history")
    tables = surrogate.save_star_with_surrogate_keys(lines_df, str(tmp_path))
    with patch.object(joins, "for_sketching", wraps=joins.for_sketching) as sketch_spy:
        surrogate.denormalize(tables)
    sketch_spy.assert_called_once()
    assert "Join" not in physical_plan(*sketch_spy.call_args.args)


@pytest.mark.parametrize("keys", [[1], [0, 0, 1]], ids=["no row", "two rows"])
def test_missing_or_duplicate_surrogate_key_raises(spark, keys):
    dimension_df = create_small_dataframe(spark, [(key,) for key in keys], "id bigint")
    with pytest.raises(surrogate.ReferentialIntegrityError):
        surrogate.check_key(spark.range(2), dimension_df, "id")
