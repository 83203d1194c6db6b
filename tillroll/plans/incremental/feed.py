"""Incremental loads of new order lines into stored tables. Interrupted loads are safe to retry."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from tillroll.operators.cleaning import parse_dates
from tillroll.operators.joins import filter_new_rows
from tillroll.plans.customers.rfm import (
    TOTALS_AGGREGATORS,
    customer_totals,
    latest,
    select_rfm_output,
    with_rfm_metrics,
)
from tillroll.plans.quality.thresholds import Thresholds
from tillroll.plans.star.versions import (
    CUSTOMER_ATTRIBUTES,
    get_latest_customer_versions,
)
from tillroll.scratch import materialize, new_scratch_folder
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.keyed import LOAD_NO, KeyedTable
from tillroll.sources.schemas import working_name
from tillroll.sources.tables import append_rows, read_table, save_once


def append_new_lines(
    feed: DataFrame, table_path: str, thresholds: Thresholds
) -> DataFrame:
    """Clean the feed, append the lines not yet in the target table and return them as stored.

    Lines are deduplicated against the table's row ids, so a partial load can safely be rerun.
    """
    target = feed.sparkSession.read.parquet(table_path)
    columns = [working_name(name) for name in target.columns]
    new_lines = filter_new_rows(
        thresholds.apply(feed.select(columns)), target.toDF(*columns), ["row_id"]
    ).distinct()
    return append_rows(new_lines.toDF(*target.columns), table_path).toDF(*columns)


def upsert_customers(dimension: KeyedTable, feed: DataFrame) -> DataFrame:
    """Upsert each customer's latest name and segment (SCD Type 1), writing only changed rows.

    Returns the dimension after the upsert, with the ``action`` taken for each customer.
    """
    incoming = get_latest_customer_versions(feed, ["customer_id"], "sent_at", "row_id")
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    existing = dimension.read().select("customer_id", attributes.alias("stored"))
    action = when(isnull("stored"), "inserted").when(
        col("stored") != attributes, "updated"
    )
    joined = incoming.join(existing, "customer_id", "left").withColumn("action", action)
    changes = materialize(joined.filter("action IS NOT NULL").drop("stored"))
    dimension.upsert(changes.drop("action"))
    actions = changes.select("customer_id", "action")
    return (
        dimension.read()
        .join(actions, "customer_id", "left")
        .fillna("unchanged", ["action"])
    )


def load_customer_totals(feed: DataFrame, history: DataFrame, folder: str) -> DataFrame:
    """Add the feed's new lines to the stored totals per customer, and return those totals.

    The first load initializes the totals from ``history``. Each load appends its new lines to a
    ledger partition for the next load number, then atomically adds that partition to the totals. A
    failure in between leaves the number uncommitted, so the next load reuses it and picks up the
    lines already written.
    """
    spark = feed.sparkSession
    ledger_path = f"{folder}/ledger"
    totals = KeyedTable(spark, f"{folder}/totals", ["customer_id"])
    zero = lit(0).cast("bigint")
    totals.start_from(
        customer_totals(history).withColumns({"new_lines": zero, LOAD_NO: zero})
    )
    load_no = (totals.read().agg(F.max(LOAD_NO)).first()[0] or 0) + 1

    lines = feed.select("row_id", "customer_id", "order_date", "sales").distinct()
    lines = parse_dates(lines, ["order_date"])
    read_ledger = spark.read.schema(lines.schema).parquet
    processed_ids = history.select("row_id")
    if files.exists(spark, ledger_path):
        processed_ids = processed_ids.union(read_ledger(ledger_path).select("row_id"))
    partition_path = f"{ledger_path}/{LOAD_NO}={load_no}"
    filter_new_rows(lines, processed_ids, ["row_id"]).write.parquet(
        partition_path, mode="append"
    )

    batch_totals = customer_totals(read_ledger(partition_path)).withColumn(
        "new_lines", col("lines")
    )
    totals.accumulate(batch_totals, load_no, TOTALS_AGGREGATORS | {"new_lines": F.sum})
    return totals.read()


def append_cleaned_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Clean new feed lines using the raw extract's thresholds and append them to the history."""
    folder = folder or new_scratch_folder(spark, "appended-history")
    history = read_table(spark, data_dir, "order_history")
    baseline = read_table(spark, data_dir, "raw_orders")
    setup_tasks = {
        "lines": partial(save_once, history, f"{folder}/lines"),
        "thresholds": partial(Thresholds.stored, f"{folder}/thresholds.json", baseline),
    }
    thresholds = run_concurrently(spark, setup_tasks)["thresholds"]
    feed = read_table(spark, data_dir, "order_feed")
    return append_new_lines(feed, f"{folder}/lines", thresholds)


def upsert_customer_dim(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the feed into a stored dimension with one row per customer."""
    folder = folder or new_scratch_folder(spark, "customers")
    history = read_table(spark, data_dir, "order_history")
    dimension = KeyedTable(spark, folder, ["customer_id"])
    dimension.start_from(
        get_latest_customer_versions(history, ["customer_id"], "order_date", "row_id")
    )
    return upsert_customers(dimension, read_table(spark, data_dir, "order_feed"))


def refresh_rfm(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally refresh RFM metrics from the stored totals and the feed's new lines."""
    folder = folder or new_scratch_folder(spark, "customer-totals")
    feed, history = (
        read_table(spark, data_dir, name) for name in ("order_feed", "order_history")
    )
    totals = load_customer_totals(feed, history, folder)
    customers = with_rfm_metrics(totals, latest(totals, "last_order_date"))
    return select_rfm_output(customers, "new_lines")
