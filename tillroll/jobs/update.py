"""Update job: incrementally maintain the cleaned table, star schema and reports.

Each dimension row stores the count and total sales of its order lines. An update is computed once,
as a delta of removed and added lines, and persisted under a load number before any table changes.
Each table then applies that delta idempotently. Reports are built from the dimension aggregates,
so they never scan the fact table.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillroll.functions.amounts import known, total
from tillroll.functions.dates import calendar_parts
from tillroll.operators.joins import Lookup, filter_new_rows
from tillroll.plans.incremental.changes import get_latest_changes
from tillroll.plans.quality.thresholds import Thresholds
from tillroll.plans.sales.reports import REPORTS
from tillroll.plans.star.schema import DIMENSIONS, FACT_COLUMNS, Star
from tillroll.scratch import materialize, new_scratch_folder
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.keyed import DELETED, LOAD_NO, KeyedTable
from tillroll.sources.schemas import ORDER_COLUMNS
from tillroll.sources.tables import read_table, save_tables

# Tables at order-line grain, and aggregate tables with the line count and sales per key.
LINE_TABLES = {"cleaned": ORDER_COLUMNS, "fact_trans": ("row_id", *FACT_COLUMNS)}
AGGREGATE_TABLES = {
    "cust_dim": DIMENSIONS["customer"],
    "product_dim": DIMENSIONS["product"],
    "loc_dim": DIMENSIONS["location"],
    "time_dim": ("order_date", "year", "quarter", "month", "week", "day"),
    "customer_places": ("customer_id", "postal_code"),
}
# The aggregate table each report reads instead of the fact table.
REPORT_SOURCE_TABLES = {
    "category": "product_dim",
    "sub_category": "product_dim",
    "location_segment": "customer_places",
    "monthly": "time_dim",
    "quarterly": "time_dim",
    "yearly": "time_dim",
    "location": "loc_dim",
}


class StoredMart:
    """The data mart in ``folder``: the cleaned table, star schema and seven reports."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        keys = dict.fromkeys(LINE_TABLES, ("row_id",)) | AGGREGATE_TABLES
        self.tables = {
            name: KeyedTable(spark, f"{folder}/{name}", keys[name]) for name in keys
        }

    def report(self, name: str) -> DataFrame:
        """Read a stored report by its name in ``REPORTS``."""
        return self.spark.read.parquet(f"{self.folder}/reports/{name}")

    def update(
        self,
        history_df: DataFrame,
        feed_df: DataFrame,
        changes_df: DataFrame,
        thresholds: Thresholds,
    ) -> None:
        """Update all tables, initializing them from ``history_df`` on the first run.

        Inserts the lines of ``feed_df`` that pass ``thresholds`` and have a new row id. The latest
        change per row id in ``changes_df`` then replaces or deletes that id's lines. The change log
        must be complete, because it prevents deleted lines from being reinserted. An interrupted
        load is completed before a new one is computed.
        """
        load_numbers = map(int, files.list_names(self.spark, f"{self.folder}/loads"))
        last_load = max(load_numbers, default=0)
        if not self._is_applied(0):
            self._start_from(history_df)
        elif not self._is_applied(last_load) and files.is_write_complete(
            self.spark, self._load(last_load)
        ):
            self._apply(last_load)
        delta_df = self._difference(
            thresholds.apply(feed_df.select(*ORDER_COLUMNS)), changes_df
        )
        delta_df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(
            self._load(last_load + 1)
        )
        self._apply(last_load + 1)

    def _start_from(self, history_df: DataFrame) -> None:
        initial_dfs = {
            name: history_df.select(*columns) for name, columns in LINE_TABLES.items()
        }
        for name, totals_df in _compute_aggregate_deltas(
            history_df.withColumn("lines", lit(1))
        ).items():
            initial_dfs[name] = totals_df.withColumn(LOAD_NO, lit(0).cast("bigint"))
        tasks = {
            name: partial(self.tables[name].start_from, initial_dfs[name])
            for name in initial_dfs
        }
        run_concurrently(self.spark, tasks)
        self._save_reports()
        files.save_report(self.spark, self._load(0), {})

    def _difference(self, incoming_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the distinct lines of each changed row id, with their insert and delete counts."""
        stored_df = self.tables["cleaned"].read()
        latest_changes_df = materialize(get_latest_changes(changes_df, ORDER_COLUMNS))
        corrected_ids = Lookup(latest_changes_df.select("row_id"), ["row_id"])
        uncorrected_df = materialize(corrected_ids.unmatched(incoming_df).distinct())
        new_df = filter_new_rows(uncorrected_df, stored_df, ["row_id"])
        after_df = latest_changes_df.filter(~col(DELETED)).drop(DELETED)
        before_df = corrected_ids.matched(stored_df)
        events_df = after_df.selectExpr("*", "1 AS entering", "0 AS leaving")
        events_df = events_df.unionByName(
            before_df.selectExpr("*", "0 AS entering", "1 AS leaving")
        )
        count_exprs = [F.sum(name).alias(name) for name in ("entering", "leaving")]
        delta_df = materialize(events_df.groupBy(*ORDER_COLUMNS).agg(*count_exprs))
        ids_df = delta_df.groupBy("row_id").agg(
            expr("bool_and(entering = leaving) AS unchanged")
        )
        unchanged_ids = Lookup(ids_df.filter("unchanged").select("row_id"), ["row_id"])
        # New row ids are in neither the table nor the change log, so they need no comparison.
        inserts_df = new_df.selectExpr("*", "1L AS entering", "0L AS leaving")
        return unchanged_ids.unmatched(delta_df).unionByName(inserts_df)

    def _apply(self, load_no: int) -> None:
        delta_df = self.spark.read.parquet(self._load(load_no))
        added_count, removed_count = delta_df.agg(
            F.sum("entering"), F.sum("leaving")
        ).first()
        if added_count or removed_count:
            ids_df = delta_df.groupBy("row_id").agg(
                (F.max("entering") == 0).alias(DELETED)
            )
            added_df = delta_df.filter("entering > 0").withColumn(DELETED, lit(False))
            upserts_df = added_df.unionByName(
                ids_df.filter(DELETED), allowMissingColumns=True
            )
            tasks = {
                name: partial(
                    self.tables[name].upsert, upserts_df.select(*columns, DELETED)
                )
                for name, columns in LINE_TABLES.items()
            }
            weighted_df = delta_df.withColumn("lines", col("entering") - col("leaving"))
            for name, totals_df in _compute_aggregate_deltas(weighted_df).items():
                accumulate = partial(self.tables[name].accumulate, totals_df, load_no)
                tasks[name] = partial(
                    accumulate, {"lines": F.sum, "sales": total}, counter="lines"
                )
            run_concurrently(self.spark, tasks)
            self._save_reports()
        report = {"lines_added": added_count or 0, "lines_removed": removed_count or 0}
        files.save_report(self.spark, self._load(load_no), report)

    def _save_reports(self) -> None:
        aggregates = run_concurrently(
            self.spark, {name: self.tables[name].read for name in AGGREGATE_TABLES}
        )
        dimensions = [
            aggregates[name].select(*AGGREGATE_TABLES[name])
            for name in Star._fields[:-1]
        ]
        reports = {
            name: report.run(
                Star(*dimensions, fact_trans=aggregates[REPORT_SOURCE_TABLES[name]])
            )
            for name, report in REPORTS.items()
        }
        save_tables(reports, f"{self.folder}/reports")

    def _load(self, load_no: int) -> str:
        return f"{self.folder}/loads/{load_no}"

    def _is_applied(self, load_no: int) -> bool:
        """Check for the load's report, which is written last and acts as its commit marker."""
        return (
            files.read_json(self.spark, f"{self._load(load_no)}/{files.REPORT_FILE}")
            is not None
        )


def _compute_aggregate_deltas(weighted_df: DataFrame) -> dict[str, DataFrame]:
    """Compute the delta for each of ``AGGREGATE_TABLES``, weighting rows by column ``lines``."""
    dated_df = weighted_df.withColumns(calendar_parts("order_date"))
    agg_exprs = F.sum("lines").alias("lines"), total(
        known("sales") * col("lines")
    ).alias("sales")
    return {
        name: dated_df.groupBy(*key).agg(*agg_exprs)
        for name, key in AGGREGATE_TABLES.items()
    }


def mart_update_job(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the stored order lines, star schema and reports from the feed and the change log."""
    mart = StoredMart(spark, folder or new_scratch_folder(spark, "updated-mart"))
    history_df, feed_df, changes_df, baseline_df = (
        read_table(spark, data_dir, name)
        for name in ("order_history", "order_feed", "order_changes", "raw_orders")
    )
    thresholds = Thresholds.stored(f"{mart.folder}/thresholds.json", baseline_df)
    mart.update(history_df, feed_df, changes_df, thresholds)
    report_names = "category", "location", "monthly"
    reports = [
        mart.report(name).withColumn("report", lit(name)) for name in report_names
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), reports
    )
    keys = [key for name in report_names for key in REPORTS[name].keys]
    return combined_df.select("report", *keys, "total_sales")
