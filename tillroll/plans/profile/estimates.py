"""Approximate statistics with error bounds, for when exact results would need a full shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    trunc,
)

from tillroll.functions.amounts import known
from tillroll.functions.columns import column
from tillroll.operators.profiling import estimated_profile, summarize
from tillroll.operators.sketches import (
    distinct_sketch,
    estimated_quantiles,
    for_sketching,
    frequent_values,
    hash_for_sketch,
)
from tillroll.scratch import new_scratch_folder
from tillroll.sources.tables import read_table, save_table

PERIOD_TYPES = ("month", "quarter", "year")


def estimate_sales_quartiles(lines: DataFrame, group_col: str) -> DataFrame:
    """Estimate sales quartiles per ``group_col`` and ``overall``, within 0.1% rank error."""
    amounts = for_sketching(lines.filter(known("sales").isNotNull()))
    quartiles = estimated_quantiles("sales", [0.25, 0.5, 0.75])
    estimates = amounts.rollup(group_col).agg(
        (grouping(group_col) == 1).alias("overall"),
        count("*").alias("value_count"),
        *[
            quartiles[index].alias(name)
            for index, name in enumerate(["q1", "median", "q3"])
        ],
    )
    return estimates.select("overall", group_col, "value_count", "q1", "median", "q3")


def estimate_frequent_keys(
    lines: DataFrame, key_cols: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Estimate counts for keys that make up at least ``min_share`` of a column's non-null values.

    The threshold is lowered by 10% to allow for sketch error, so a few rarer keys may appear.
    """
    measures = {
        name: {
            "values": count(column(name)),
            "frequent": frequent_values(
                column(name).cast("string"), math.ceil(1.25 / min_share)
            ),
        }
        for name in key_cols
    }
    column_stats = summarize(for_sketching(lines), measures)
    candidates = column_stats.select(
        "column_name", "values", inline("frequent")
    ).dropna()
    frequent = candidates.filter(col("count") >= col("values") * (0.9 * min_share))
    return frequent.selectExpr(
        "column_name", "item AS key_value", "count AS approx_lines"
    )


def build_monthly_activity_sketches(lines: DataFrame) -> DataFrame:
    """Build one bounded-size row per month: line count and HLL sketches of customers and orders."""
    hashed = hash_for_sketch(
        lines.filter("order_date IS NOT NULL"), ["customer_id", "order_id"]
    )
    return hashed.groupBy(trunc("order_date", "month").alias("order_month")).agg(
        count("*").alias("lines"),
        distinct_sketch("customer_id").alias("customers"),
        distinct_sketch("order_id").alias("orders"),
    )


def estimate_activity_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct customers and orders by month, quarter and year."""
    periods = [struct(lit(unit), trunc("order_month", unit)) for unit in PERIOD_TYPES]
    return (
        sketches.select(
            "*", inline(array(*periods)).alias("period_type", "period_start")
        )
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("lines").alias("lines"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        )
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales quartiles of the raw extract, per sub-category and overall."""
    return estimate_sales_quartiles(
        read_table(spark, data_dir, "raw_orders"), "sub_category"
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for all columns of the cleaned table."""
    return estimated_profile(read_table(spark, data_dir, "order_history"))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers, products and postal codes appear on at least 0.5% of lines."""
    lines = read_table(spark, data_dir, "order_history")
    return estimate_frequent_keys(lines, ["customer_id", "product_id", "postal_code"])


def approx_active_customers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save monthly sketches and estimate customers and orders per month, quarter and year."""
    folder = folder or new_scratch_folder(spark, "monthly-sketches")
    sketches = build_monthly_activity_sketches(
        read_table(spark, data_dir, "order_history")
    )
    return estimate_activity_by_period(save_table(sketches, folder))
