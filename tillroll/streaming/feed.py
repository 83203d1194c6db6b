"""Tables maintained incrementally from the order feed.

The feed has at-least-once delivery, with no guarantees on ordering or delay. Every job deduplicates
on ``row_id`` and keeps late data, so its result doesn't depend on arrival order, batch boundaries
or restarts. Each job takes the feed as a streaming DataFrame and needs its own folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when
from pyspark.sql.types import StructType

from tillroll.functions.amounts import known, total
from tillroll.operators.cleaning import Fences, parse_dates
from tillroll.operators.joins import Lookup
from tillroll.plans.customers.rfm import (
    RFM_METRICS,
    customer_totals,
    latest,
    with_rfm_metrics,
)
from tillroll.plans.quality.thresholds import Thresholds
from tillroll.plans.star.schema import dimension
from tillroll.scratch import new_scratch_folder
from tillroll.sources.keyed import LOAD_NO, KeyedTable
from tillroll.sources.schemas import DATE_COLUMNS, ORDER_COLUMNS
from tillroll.sources.tables import read_table, save_once, stream_table
from tillroll.streaming.redelivery import deduplicate_messages
from tillroll.streaming.runner import append_to_table, for_each_batch, upsert_to_table

CATEGORY_KEY = ["known", "category", "product_name"]
CATEGORY_REPORT_SCHEMA = (
    "known boolean, category string, product_name string, lines bigint, total_sales double,"
    f" {LOAD_NO} bigint"
)


def unique_lines(feed_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``row_id`` and ``columns``, deduplicate on ``row_id`` and parse any date columns."""
    lines_df = deduplicate_messages(feed_df.select("row_id", *columns), "row_id")
    return parse_dates(lines_df, [name for name in DATE_COLUMNS if name in columns])


def maintain_order_lines(feed_df: DataFrame, folder: str) -> DataFrame:
    """Append each order line in the feed to a typed table exactly once."""
    columns = [name for name in ORDER_COLUMNS if name != "row_id"]
    return append_to_table(unique_lines(feed_df, *columns), folder)


def maintain_daily_sales(feed_df: DataFrame, folder: str) -> DataFrame:
    """Maintain sales by order date and region; late lines update their original order date."""
    key = ["order_date", "region"]
    lines_df = unique_lines(feed_df, *key, "sales", "sent_at").filter(
        "order_date IS NOT NULL"
    )
    daily_df = lines_df.groupBy(key).agg(
        count("*").alias("lines"),
        total(known("sales")).alias("total_sales"),
        count_if(col("sent_at").cast("date") > col("order_date")).alias("late_lines"),
    )
    return upsert_to_table(daily_df, folder, key)


def maintain_category_sales(
    feed_df: DataFrame, folder: str, products_df: DataFrame
) -> DataFrame:
    """Maintain the category report by joining the feed to the ``products_df`` dimension.

    Lines with unmatched products are grouped into one row with ``known`` false. Each batch is
    pre-aggregated by product before the join, and the dimension is filtered to those products.
    """
    schema = StructType.fromDDL(CATEGORY_REPORT_SCHEMA)
    report = KeyedTable(feed_df.sparkSession, f"{folder}/table", CATEGORY_KEY, schema)
    dim_df = products_df.select(
        "product_id", lit(True).alias("known"), "category", "product_name"
    )

    def process_batch(batch_df: DataFrame, load_no: int) -> None:
        agg_exprs = count("*").alias("lines"), total(known("sales")).alias(
            "total_sales"
        )
        product_sales = Lookup(
            batch_df.groupBy("product_id").agg(*agg_exprs), ["product_id"]
        )
        matched_dim_df = product_sales.join(dim_df, "left_semi")
        enriched_df = product_sales.table.join(
            matched_dim_df, "product_id", "left"
        ).fillna(False, ["known"])
        report.accumulate(enriched_df, load_no, {"lines": F.sum, "total_sales": total})

    for_each_batch(unique_lines(feed_df, "product_id", "sales"), folder, process_batch)
    return report.read().drop(LOAD_NO)


def maintain_customer_rfm(feed_df: DataFrame, folder: str) -> DataFrame:
    """Maintain each customer's RFM metrics from the feed.

    Only totals are stored. Recency is derived at read time, so a new day requires no rewrites.
    """
    lines_df = unique_lines(feed_df, "customer_id", "order_date", "sales")
    totals_df = upsert_to_table(customer_totals(lines_df), folder, ["customer_id"])
    rfm_df = with_rfm_metrics(
        totals_df, latest(totals_df, "last_order_date"), paired=False
    )
    return rfm_df.select("customer_id", "last_order_date", *RFM_METRICS)


def maintain_outlier_alerts(
    feed_df: DataFrame, folder: str, fences: Fences
) -> DataFrame:
    """Append one alert per order line whose amount is missing or outside the outlier ``fences``.

    Lines are filtered before deduplication, so only alerts are tracked in the state store.
    """
    reason = when(known("sales").isNull(), "no_amount").otherwise(fences.side("sales"))
    checked_df = feed_df.select(
        "row_id", "order_id", "customer_id", "sales", reason.alias("reason")
    )
    return append_to_table(
        deduplicate_messages(checked_df.filter("reason IS NOT NULL"), "row_id"), folder
    )


def maintain_feed_quality(feed_df: DataFrame, folder: str) -> DataFrame:
    """Maintain counts of deliveries, distinct lines and data quality issues by send date."""
    quality_checks = {
        "no_customer": isnull("customer_id"),
        "no_postal_code": isnull("postal_code"),
        "no_amount": known("sales").isNull(),
        "bad_dates": isnull("order_date") | isnull("ship_date"),
    }
    deliveries_df = parse_dates(feed_df, DATE_COLUMNS).withColumns(
        {"sent_date": col("sent_at").cast("date"), **quality_checks}
    )
    # Every delivery appears with a null row_id; each line's first delivery also appears with its ID.
    events_df = unique_lines(deliveries_df, "sent_date", *quality_checks).unionByName(
        deliveries_df.select("sent_date"), allowMissingColumns=True
    )
    delivery_count = count_if(isnull("row_id"))
    line_count = count("row_id")
    daily_df = events_df.groupBy("sent_date").agg(
        delivery_count.alias("deliveries"),
        line_count.alias("lines"),
        (delivery_count - line_count).alias("duplicates"),
        *[count_if(name).alias(name) for name in quality_checks],
    )
    return upsert_to_table(daily_df, folder, ["sent_date"])


def stream_dedup_orders(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the feed into a typed, deduplicated table of order lines."""
    folder = folder or new_scratch_folder(spark, "order-lines")
    feed_df = stream_table(spark, data_dir, "order_feed")
    return maintain_order_lines(feed_df, folder)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate the feed into daily sales by region, updating past days as late data arrives."""
    folder = folder or new_scratch_folder(spark, "daily-sales")
    feed_df = stream_table(spark, data_dir, "order_feed")
    return maintain_daily_sales(feed_df, folder)


def stream_category_sales(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the category best-seller report from the feed and the stored product dimension."""
    folder = folder or new_scratch_folder(spark, "category-sales")
    history_df = read_table(spark, data_dir, "order_history")
    products_df = save_once(dimension(history_df, "product"), f"{folder}/products")
    feed_df = stream_table(spark, data_dir, "order_feed")
    return maintain_category_sales(feed_df, folder, products_df)


def stream_customer_rfm(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update each customer's recency, frequency and monetary value from the feed."""
    folder = folder or new_scratch_folder(spark, "customer-measures")
    feed_df = stream_table(spark, data_dir, "order_feed")
    return maintain_customer_rfm(feed_df, folder)


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Flag missing or outlier amounts in the feed, using the raw extract as the baseline."""
    folder = folder or new_scratch_folder(spark, "outlier-alerts")
    baseline_df = read_table(spark, data_dir, "raw_orders")
    fences = Thresholds.stored(f"{folder}/thresholds.json", baseline_df).fences
    return maintain_outlier_alerts(
        stream_table(spark, data_dir, "order_feed"), folder, fences
    )


def stream_feed_quality(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count duplicates, missing values and unparseable dates in the feed by send date."""
    folder = folder or new_scratch_folder(spark, "feed-quality")
    feed_df = stream_table(spark, data_dir, "order_feed")
    return maintain_feed_quality(feed_df, folder)
