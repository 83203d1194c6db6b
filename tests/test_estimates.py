"""Tests that estimates and samples stay within their documented error bounds."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tests.compare import fetch_sql_rows
from tillroll.plans.profile import estimates
from tillroll.plans.profile.exact import exploration_sample, fact_exploration_sample
from tillroll.plans.quality.outliers import (
    approx_outlier_removal,
    remove_outliers_approximately,
)
from tillroll.sources.schemas import ORDER_COLUMNS
from tillroll.sources.tables import read_table


def assert_rank_within_tolerance(value, sorted_values, probability):
    n = len(sorted_values)
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank
    assert min_rank - (0.001 * n + 1) <= probability * n <= max_rank + (0.001 * n + 1)


def assert_count_within_tolerance(estimate, exact):
    assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT grouping(sub_category) = 1, sub_category, list(sales ORDER BY sales)
        FROM raw_orders WHERE NOT isnan(sales) GROUP BY ROLLUP (sub_category) HAVING count(*) > 0
    """
    sales_by_group = {
        (is_total, sub_category): values
        for is_total, sub_category, values in fetch_sql_rows(data_dir, sql)
    }
    rows = estimates.approx_sales_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(sales_by_group.keys())
    for row in rows:
        assert row.value_count == len(sales_by_group[row[:2]])
        for value, probability in (row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75):
            assert_rank_within_tolerance(value, sales_by_group[row[:2]], probability)


def test_approx_outlier_removal_is_exact_given_estimated_quartiles(spark, data_dir):
    deduplicated_rows = fetch_sql_rows(
        data_dir, "SELECT sales FROM (SELECT DISTINCT * FROM raw_orders)"
    )
    values = sorted(
        x for (x,) in deduplicated_rows if x is not None and not math.isnan(x)
    )
    (row,) = approx_outlier_removal(spark, data_dir).collect()
    assert (row.value_count, row.no_amount) == (
        len(values),
        len(deduplicated_rows) - len(values),
    )
    if not values:
        assert row[2:] == (None, None, None, None, 0, 0, 0.0)
        return
    assert_rank_within_tolerance(row.q1, values, 0.25)
    assert_rank_within_tolerance(row.q3, values, 0.75)
    assert row.lower_fence == row.q1 - 1.5 * (row.q3 - row.q1)
    assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
    inliers = [x for x in values if row.lower_fence <= x <= row.upper_fence]
    assert (row.kept, row.outliers) == (len(inliers), len(values) - len(inliers))
    assert row.kept_sales == pytest.approx(math.fsum(inliers))


def test_approx_outlier_removal_overwrites_previous_output(spark, messy_data, tmp_path):
    raw_df = read_table(spark, messy_data, "raw_orders")
    for _ in range(2):
        report = remove_outliers_approximately(raw_df, str(tmp_path)).first()
    assert spark.read.parquet(str(tmp_path)).count() == report.kept


def test_column_profile_estimates_distinct_values(spark, data_dir):
    rows = estimates.approx_column_profile(spark, data_dir).collect()
    assert tuple(row.column_name for row in rows) == ORDER_COLUMNS
    for name, non_null_count, null_count, approx_distinct in rows:
        sql = (
            f"SELECT count(*), count({name}), count(DISTINCT {name}) FROM order_history"
        )
        ((row_count, expected_non_null, exact_distinct),) = fetch_sql_rows(
            data_dir, sql
        )
        assert (non_null_count, null_count) == (
            expected_non_null,
            row_count - expected_non_null,
        )
        assert_count_within_tolerance(approx_distinct, exact_distinct)


def test_active_customers_are_estimated_for_every_period(spark, data_dir):
    sql = """
        SELECT
            kind, date_trunc(kind, order_date)::DATE,
            count(*), count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS kind FROM order_history)
        WHERE order_date IS NOT NULL
        GROUP BY ALL
    """
    expected = sorted(fetch_sql_rows(data_dir, sql))
    rows = sorted(estimates.approx_active_customers(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [row[:3] for row in expected]
    for row, (*_, exact_customers, exact_orders) in zip(rows, expected):
        assert_count_within_tolerance(row.approx_customers, exact_customers)
        assert_count_within_tolerance(row.approx_orders, exact_orders)


def test_frequent_keys_include_all_heavy_hitters_and_exclude_rare_keys(spark, data_dir):
    rows = estimates.approx_frequent_keys(spark, data_dir).collect()
    for name in "customer_id", "product_id", "postal_code":
        sql = f"SELECT {name}::VARCHAR, count({name}) FROM order_history GROUP BY 1"
        exact_counts = {
            key: count
            for key, count in fetch_sql_rows(data_dir, sql)
            if key is not None
        }
        n = sum(exact_counts.values())
        approx_counts = {
            row.key_value: row.approx_lines for row in rows if row.column_name == name
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.005 * n
        } <= set(approx_counts)
        for key, estimate in approx_counts.items():
            assert exact_counts[key] >= 0.004 * n
            assert abs(estimate - exact_counts[key]) <= 0.001 * n


def test_sample_takes_one_percent_of_every_stratum(spark, data_dir):
    sample = fact_exploration_sample(spark, data_dir)
    population = fetch_sql_rows(
        data_dir, f"SELECT {', '.join(sample.columns[:-1])} FROM order_history"
    )
    sampled_rows = sample.collect()
    assert not Counter(row[:-1] for row in sampled_rows) - Counter(population)

    def get_stratum(row):
        return row[5] and row[5].year, row[7]

    stratum_sizes = Counter(map(get_stratum, population))
    assert Counter(map(get_stratum, sampled_rows)) == {
        key: math.ceil(n / 100) for key, n in stratum_sizes.items()
    }
    assert all(
        row.stratum_lines == stratum_sizes[get_stratum(row)] for row in sampled_rows
    )


def test_sample_is_unbiased_and_deterministic_across_partitionings(spark, sample_data):
    orders_df = read_table(spark, sample_data, "order_history").filter(
        "order_date IS NOT NULL"
    )
    sampled_rows = exploration_sample(orders_df, one_in=10).collect()
    assert Counter(
        exploration_sample(orders_df.repartition(7), one_in=10).collect()
    ) == Counter(sampled_rows)
    assert Counter(
        exploration_sample(orders_df, one_in=10, seed=2).collect()
    ) != Counter(sampled_rows)
    population = orders_df.select("sales", "order_date").collect()
    for get_metric in (lambda row: row.sales), (
        lambda row: row.order_date.timetuple().tm_yday
    ):
        values = list(map(get_metric, population))
        error = statistics.fmean(map(get_metric, sampled_rows)) - statistics.fmean(
            values
        )
        assert abs(error) <= 4 * statistics.stdev(values) / math.sqrt(len(sampled_rows))
