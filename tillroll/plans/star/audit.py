"""Audits of dimension key uniqueness and the effect of join fan-out on reports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    trim,
    when,
)

from tillroll.functions.amounts import sum_counts, total
from tillroll.operators.joins import Lookup
from tillroll.plans.star.schema import DIMENSIONS
from tillroll.scratch import materialize
from tillroll.session import run_concurrently
from tillroll.sources.tables import read_table


def count_key_versions(lines_df: DataFrame, dim_name: str) -> DataFrame:
    """Return the version count, line count and total sales per dimension key, including null."""
    key, *attributes = DIMENSIONS[dim_name]
    versions_df = _sum_lines_and_sales(
        lines_df.withColumn("lines", lit(1)), key, *attributes
    )
    return versions_df.groupBy(key).agg(
        count("*").alias("versions"),
        F.sum("lines").alias("lines"),
        total("sales").alias("sales"),
    )


def check_dimension_keys(lines_df: DataFrame) -> DataFrame:
    """Return row, distinct key and duplicate key counts for each dimension."""
    check_dfs = []
    for dim_name, (key, *_) in DIMENSIONS.items():
        version_count = when(isnotnull(key), col("versions"))
        check_dfs.append(
            count_key_versions(lines_df, dim_name).agg(
                lit(dim_name).alias("dimension"),
                sum_counts("versions").alias("dim_rows"),
                (sum_counts("versions") - sum_counts(version_count)).alias(
                    "null_key_rows"
                ),
                count(key).alias("distinct_keys"),
                count_if(version_count > 1).alias("repeated_keys"),
                coalesce(F.max(version_count), lit(0)).alias("max_versions"),
            )
        )
    return reduce(DataFrame.unionByName, check_dfs)


def audit_fanout(lines_df: DataFrame) -> DataFrame:
    """Measure the order lines and sales dropped or duplicated by each join used in the reports.

    The order lines themselves are never joined. A line's weight (the number of rows the join would
    produce for it) is derived from the version counts of its keys.
    """
    join_paths = {}
    for name, (key, *_) in DIMENSIONS.items():
        weight = when(isnull(key), 0).otherwise(col("versions"))
        join_paths[name] = count_key_versions(lines_df, name).withColumn(
            "weight", weight
        )
    # Checkpoint these two because each is read twice.
    actions = {
        name: partial(materialize, join_paths[name])
        for name in ("customer", "location")
    }
    join_paths |= run_concurrently(lines_df.sparkSession, actions)

    customers_df = join_paths["customer"].selectExpr("customer_id", "weight AS names")
    locations_df = join_paths["location"].selectExpr("postal_code", "weight AS places")
    combined_df = _sum_lines_and_sales(
        lines_df.withColumn("lines", lit(1)), "customer_id", "postal_code"
    )
    # Re-aggregate before the second join to avoid skew from postal codes with many customers.
    combined_df = _sum_lines_and_sales(
        combined_df.join(customers_df, "customer_id", "left"), "names", "postal_code"
    )
    combined_df = combined_df.join(locations_df, "postal_code", "left")
    join_paths["customer_location"] = combined_df.withColumn(
        "weight", expr("coalesce(names * places, 0)")
    )
    return reduce(
        DataFrame.unionByName, [_reconcile(df, path) for path, df in join_paths.items()]
    )


def find_customer_id_variants(lines_df: DataFrame) -> DataFrame:
    """Find customer IDs that differ from another only by case or leading and trailing spaces.

    Each variant is returned with its line count, total sales and canonical ``main_id``: the variant
    with the most order lines, with ties broken by ascending ID.
    """
    variants_df = (
        lines_df.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(count("*").alias("lines"), total("sales").alias("total_sales"))
    )
    variants_df = materialize(
        variants_df.withColumn("customer", lower(trim("customer_id")))
    )
    main_id = F.min(struct(-col("lines"), "customer_id"))["customer_id"]
    customers_df = variants_df.groupBy("customer").agg(
        main_id.alias("main_id"), count("*").alias("spellings")
    )
    return (
        Lookup(customers_df.filter("spellings > 1"), ["customer"])
        .join(variants_df)
        .drop("customer")
    )


def _sum_lines_and_sales(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.sum("lines").alias("lines"), total("sales").alias("sales")
    )


def _reconcile(weighted_df: DataFrame, join_path: str) -> DataFrame:
    line_count = col("lines")
    sales = col("sales")
    weight = col("weight")
    return weighted_df.agg(
        lit(join_path).alias("join_path"),
        sum_counts(line_count).alias("fact_lines"),
        total(sales).alias("fact_sales"),
        sum_counts(when(weight == 0, line_count)).alias("dropped_lines"),
        total(when(weight == 0, sales)).alias("dropped_sales"),
        sum_counts(when(weight > 1, line_count)).alias("multiplied_lines"),
        sum_counts(weight * line_count).alias("joined_rows"),
        total(weight * sales).alias("joined_sales"),
    )


def dim_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dimension for duplicate keys that would double-count sales in a join."""
    return check_dimension_keys(read_table(spark, data_dir, "order_history"))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fact table totals against report totals for each join."""
    return audit_fanout(read_table(spark, data_dir, "order_history"))


def split_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers that segmentation counts more than once because their ID has variants."""
    return find_customer_id_variants(read_table(spark, data_dir, "order_history"))
