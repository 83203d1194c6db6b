"""Detect duplicate rows and orders with inconsistent lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from tillroll.functions.amounts import sum_counts
from tillroll.operators.cleaning import (
    deduplicate_with_counts,
    parse_dates,
    unique_rows,
)
from tillroll.sources.schemas import DATE_COLUMNS
from tillroll.sources.tables import read_table


def count_duplicates(raw: DataFrame) -> DataFrame:
    """Return one row counting total, unique and duplicate rows, and ids shared by distinct rows."""
    by_id = deduplicate_with_counts(raw, ["row_id"]).groupBy("row_id")
    id_counts = by_id.agg(F.sum("copies").alias("copies"), count("*").alias("variants"))
    return id_counts.agg(
        sum_counts("copies").alias("total_rows"),
        sum_counts("variants").alias("unique_rows"),
        (sum_counts("copies") - sum_counts("variants")).alias("duplicate_rows"),
        count(when(col("variants") > 1, col("row_id"))).alias("conflicting_row_ids"),
    )


def find_inconsistent_orders(raw: DataFrame) -> DataFrame:
    """Find orders with conflicting customers, order dates or postal codes.

    Also returns orders with a line whose ship date precedes its order date.
    """
    check_cols = ["order_id", "customer_id", "postal_code", *DATE_COLUMNS]
    lines = parse_dates(
        unique_rows(raw.filter("order_id IS NOT NULL"), check_cols), DATE_COLUMNS
    )
    # Pre-aggregate so most orders are a single row before the distinct counts expand the input.
    variants = lines.groupBy(
        "order_id", "customer_id", "order_date", "postal_code"
    ).agg(
        count("*").alias("lines"),
        count_if(col("ship_date") < col("order_date")).alias("shipped_early"),
    )
    orders = variants.groupBy("order_id").agg(
        F.sum("lines").alias("lines"),
        count_distinct("customer_id").alias("customers"),
        count_distinct("order_date").alias("order_dates"),
        count_distinct("postal_code").alias("postal_codes"),
        F.sum("shipped_early").alias("shipped_early"),
    )
    return orders.filter(
        "greatest(customers, order_dates, postal_codes) > 1 OR shipped_early > 0"
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and conflicting row ids in the raw extract."""
    return count_duplicates(read_table(spark, data_dir, "raw_orders"))


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw extract and add each row's occurrence count."""
    return deduplicate_with_counts(read_table(spark, data_dir, "raw_orders"))


def inconsistent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders in the raw extract whose lines conflict or ship before the order date."""
    return find_inconsistent_orders(read_table(spark, data_dir, "raw_orders"))
