"""Slowly changing dimensions: latest version per ID (type 1) or validity periods (type 2)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    struct,
    unix_date,
)

from tillroll.operators.ranking import first_per_group
from tillroll.plans.star.schema import DIMENSIONS
from tillroll.sources.tables import read_table

CUSTOMER_ATTRIBUTES = DIMENSIONS["customer"][1:]


def get_current_products(lines_df: DataFrame) -> DataFrame:
    """Return the most recently sold version of each product, with the product's version count.

    Ties on the last sale date are broken by highest line count, then by ascending name.
    """
    key, *attributes = DIMENSIONS["product"]
    versions_df = (
        lines_df.filter(isnotnull(key))
        .groupBy(key, *attributes)
        .agg(F.max("order_date").alias("last_sold"), count("*").alias("lines"))
    )
    # Structs compare field by field with nulls first; a leading is-null flag sorts nulls last.
    tiebreakers = [field for name in attributes for field in (isnull(name), name)]
    sort_keys = (
        isnull("last_sold"),
        -unix_date("last_sold"),
        -col("lines"),
        *tiebreakers,
    )
    products_df = versions_df.groupBy(key).agg(
        F.min(struct(*sort_keys, "last_sold")).alias("current"),
        count("*").alias("versions"),
    )
    output_cols = [f"current.{name}" for name in (*attributes, "last_sold")]
    return products_df.select(key, *output_cols, "versions")


def get_latest_customer_versions(
    lines_df: DataFrame, group_cols: list[str], *order_cols: str
) -> DataFrame:
    """Return the customer name and segment from the latest order line in each group.

    Lines are ranked by ``order_cols`` descending, with ties broken by ascending name and segment.
    """
    sort_keys = [
        *map(desc_nulls_last, order_cols),
        *map(asc_nulls_last, CUSTOMER_ATTRIBUTES),
    ]
    return first_per_group(
        lines_df.dropna(subset=group_cols), group_cols, sort_keys
    ).select(*group_cols, *CUSTOMER_ATTRIBUTES)


def build_customer_scd2(lines_df: DataFrame) -> DataFrame:
    """Build an SCD type 2 customer dimension that tracks name and segment changes.

    ``valid_to`` is exclusive. Order lines are first deduplicated to one per customer and day, so
    even the largest account's window partition is bounded by the number of calendar days.
    """
    daily_df = get_latest_customer_versions(
        lines_df, ["customer_id", "order_date"], "row_id"
    )
    window = Window.partitionBy("customer_id").orderBy("order_date")
    version = struct(*CUSTOMER_ATTRIBUTES)
    is_unchanged = lag(version).over(window).eqNullSafe(version)
    changes_df = daily_df.withColumn("unchanged", is_unchanged).filter("NOT unchanged")
    valid_to = lead("order_date").over(window)
    return changes_df.select(
        "customer_id",
        row_number().over(window).alias("version_no"),
        *CUSTOMER_ATTRIBUTES,
        col("order_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def product_dim_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension with one current row per product, to avoid join fan-out."""
    return get_current_products(read_table(spark, data_dir, "order_history"))


def customer_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD type 2 customer dimension, built from order line names and segments."""
    return build_customer_scd2(read_table(spark, data_dir, "order_history"))
