"""Detect and remove sales outliers using IQR fences, and measure the revenue impact."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, trunc, when

from tillroll.functions.amounts import known, sum_counts, total
from tillroll.functions.parsing import parse_day_first_date
from tillroll.operators.cleaning import (
    QUARTILES,
    Fences,
    deduplicate_with_counts,
    iqr_fences,
    outlier_side,
    unique_rows,
    count_deduplicated_values,
)
from tillroll.operators.joins import Lookup
from tillroll.operators.quantiles import (
    quantile,
    value_distribution,
    get_values_at_ranks,
)
from tillroll.operators.sketches import estimated_quantiles, for_sketching
from tillroll.scratch import materialize, new_scratch_folder
from tillroll.sources.tables import (
    read_table,
    save_table,
    create_small_dataframe,
    stage,
)

TRIM_SCHEMA = (
    "round_no int, lines_in bigint, q1 double, q3 double, lower_fence double, upper_fence double,"
    " removed bigint, kept_sales double"
)


def count_outliers(raw: DataFrame) -> DataFrame:
    """Return one row with the exact quartiles, fences and outlier counts after deduplication."""
    value_counts = count_deduplicated_values(raw, ["sales"])
    fences = Fences.of(value_counts, "sales", weight="count")
    conditions = {
        "low_outliers": fences.side("sales") == "low",
        "high_outliers": fences.side("sales") == "high",
        "kept": fences.keeps("sales"),
        "no_amount": known("sales").isNull(),
    }
    counts = [
        sum_counts(when(cond, col("count"))).alias(name)
        for name, cond in conditions.items()
    ]
    return value_counts.agg(*fences.columns(), *counts)


def find_outliers_per_group(lines: DataFrame, group_col: str) -> DataFrame:
    """Return the lines outside their group's IQR fences, with the fences and outlier ``side``.

    ``lines`` is scanned twice.
    """
    lower, upper = iqr_fences(*[quantile("sales", p) for p in QUARTILES])
    distribution = value_distribution(lines, [group_col], "sales")
    fences = distribution.groupBy(group_col).agg(
        lower.alias("lower_fence"), upper.alias("upper_fence")
    )
    side = outlier_side("sales", col("lower_fence"), col("upper_fence"))
    return (
        Lookup(fences, [group_col])
        .join(lines)
        .withColumn("side", side)
        .filter("side IS NOT NULL")
    )


def monthly_cleaning_impact(raw: DataFrame) -> DataFrame:
    """Summarize the lines and revenue that each cleaning step removes or changes per order month."""
    month = trunc(parse_day_first_date("order_date"), "month").alias("order_month")
    with_counts = deduplicate_with_counts(raw, ["order_date", "postal_code", "sales"])
    deduped = materialize(with_counts.select(month, "postal_code", "sales", "copies"))
    is_inlier = Fences.of(deduped, "sales").keeps("sales")
    return deduped.groupBy("order_month").agg(
        F.sum("copies").alias("raw_lines"),
        (F.sum("copies") - count("*")).alias("duplicates"),
        count_if(isnull("postal_code")).alias("no_postal_code"),
        count_if(known("sales").isNull()).alias("no_amount"),
        count_if(~is_inlier).alias("outliers"),
        count_if(is_inlier).alias("kept"),
        total(when(~is_inlier, col("sales"))).alias("outlier_sales"),
        total(when(is_inlier, col("sales"))).alias("kept_sales"),
    )


def remove_outliers_approximately(raw: DataFrame, path: str) -> DataFrame:
    """Save the deduplicated rows within approximate fences to ``path`` and return a summary."""
    deduped = stage(raw.distinct(), "unique-lines")
    amount = known("sales")
    measures = count("*"), count(amount), estimated_quantiles(amount, QUARTILES)
    row_count, value_count, quartiles = for_sketching(deduped).agg(*measures).first()
    fences = Fences(*quartiles) if value_count else Fences(None, None)
    return save_table(deduped.filter(fences.keeps("sales")), path).agg(
        lit(value_count).cast("bigint").alias("value_count"),
        lit(row_count - value_count).cast("bigint").alias("no_amount"),
        *fences.columns(),
        (value_count - count("*")).alias("outliers"),
        count("*").alias("kept"),
        total("sales").alias("kept_sales"),
    )


def remove_outliers_iteratively(raw: DataFrame) -> DataFrame:
    """Repeat outlier removal until no rows are removed, returning one summary row per iteration.

    The input is scanned once. The rows left after each iteration form a contiguous range of the
    ranked distinct amounts, so iterations only query that much smaller table.
    """
    ranked = materialize(value_distribution(unique_rows(raw, ["sales"]), [], "sales"))
    running_count = col("values_so_far")
    frequency = col("values")
    aggs = (
        sum_counts(frequency),
        F.min(running_count - frequency),
        total(col("sales") * frequency),
    )
    lines_in, offset, _ = ranked.agg(*aggs).first()
    lower_bound = -math.inf
    upper_bound = math.inf
    stats = []
    while lines_in:
        q1, q3 = get_values_at_ranks(
            ranked, "sales", [offset + math.ceil(p * lines_in) for p in QUARTILES]
        )
        lower, upper = iqr_fences(q1, q3)
        lower_bound = max(lower_bound, lower)
        upper_bound = min(upper_bound, upper)
        remaining = ranked.filter(col("sales").between(lower_bound, upper_bound))
        lines_out, offset, sales = remaining.agg(*aggs).first()
        stats.append(
            (
                len(stats) + 1,
                lines_in,
                q1,
                q3,
                lower,
                upper,
                lines_in - lines_out,
                sales,
            )
        )
        if lines_out == lines_in:
            break
        lines_in = lines_out
    return create_small_dataframe(raw.sparkSession, stats, TRIM_SCHEMA)


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw extract's exact sales quartiles, IQR fences and outlier counts."""
    return count_outliers(read_table(spark, data_dir, "raw_orders"))


def outliers_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales outliers within each sub-category, since price ranges differ between them."""
    raw = read_table(spark, data_dir, "raw_orders")
    lines = materialize(
        unique_rows(raw, ["row_id", "product_id", "sub_category", "sales"])
    )
    return find_outliers_per_group(lines, "sub_category")


def cleaning_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of cleaning the raw extract for each order month."""
    return monthly_cleaning_impact(read_table(spark, data_dir, "raw_orders"))


def approx_outlier_removal(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Remove the raw extract's outliers using approximate quartiles and report the fences used."""
    folder = folder or new_scratch_folder(spark, "kept-lines")
    raw = read_table(spark, data_dir, "raw_orders")
    return remove_outliers_approximately(raw, folder)


def repeated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fences and remaining revenue as outlier removal is repeated until convergence."""
    return remove_outliers_iteratively(read_table(spark, data_dir, "raw_orders"))
