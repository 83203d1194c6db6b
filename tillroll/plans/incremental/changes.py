"""Apply a change data capture (CDC) log of inserts, updates and deletes to stored tables.

Only the latest change per line is applied, so merges are idempotent and unaffected by duplicate or
out-of-order changes.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
)

from tillroll.functions.amounts import known, sum_counts, total
from tillroll.functions.dates import calendar_parts
from tillroll.operators.joins import Lookup, find_existing_keys
from tillroll.scratch import materialize, new_scratch_folder
from tillroll.sources.files import save_report
from tillroll.sources.keyed import DELETED, KeyedTable
from tillroll.sources.tables import read_table

log = logging.getLogger(__name__)

MONTH_KEY = ["year", "month"]


@dataclass(frozen=True)
class MergeReport:
    """Counts of row ids inserted, updated and deleted by a merge."""

    inserted: int
    updated: int
    deleted: int


def get_latest_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` and a delete flag from the latest change for each ``row_id``.

    Ties on ``changed_at`` are broken by ``change_id``. Also supports streaming DataFrames.
    """
    value_cols = [name for name in columns if name != "row_id"]
    payload = struct(*value_cols, (col("change_type") == "delete").alias(DELETED))
    latest_change = max_by(payload, struct("changed_at", "change_id"))
    return (
        changes.groupBy("row_id")
        .agg(latest_change.alias("winner"))
        .select("row_id", "winner.*")
    )


def merge_changes(table: KeyedTable, changes: DataFrame) -> MergeReport:
    """Merge the change log into a table keyed by ``row_id``, writing only the changed lines.

    The merge report is saved alongside the table and returned.
    """
    target = table.read()
    latest_changes = materialize(get_latest_changes(changes, target.columns))
    existing_keys = find_existing_keys(
        target, Lookup(latest_changes.select("row_id"), ["row_id"])
    )
    joined = latest_changes.join(
        existing_keys.withColumn("found", lit(True)), "row_id", "left"
    )
    is_matched = isnotnull("found")
    is_deleted = col(DELETED)
    action_conditions = (
        ~is_matched & ~is_deleted,
        is_matched & ~is_deleted,
        is_matched & is_deleted,
    )
    report = MergeReport(*joined.agg(*map(count_if, action_conditions)).first())
    table.upsert(latest_changes)
    save_report(table.spark, table.path, asdict(report))
    log.info("merged into %s: %s", table.path, report)
    return report


def build_initial_monthly_report(history: DataFrame) -> DataFrame:
    """Aggregate monthly lines and sales, with equal original (before) and restated (after) values."""
    return _sum_signed_by_month(history.withColumn("sign", lit(1))).selectExpr(
        *MONTH_KEY,
        "lines AS lines_before",
        "sales AS sales_before",
        "lines AS lines_after",
        "sales AS sales_after",
    )


def restate_monthly_report(
    report: KeyedTable, history: DataFrame, changes: DataFrame
) -> None:
    """Restate the months affected by ``changes``, the full change log for ``history``.

    Restated totals are the original totals, minus the replaced lines, plus the new ones.
    """
    latest_changes = Lookup(
        get_latest_changes(changes, ["order_date", "sales"]), ["row_id"]
    )
    retractions = latest_changes.matched(history).selectExpr(
        "order_date", "sales", "-1 AS sign"
    )
    additions = latest_changes.table.filter(~col(DELETED)).selectExpr(
        "order_date", "sales", "1 AS sign"
    )
    deltas = _sum_signed_by_month(retractions.union(additions)).withColumn(
        "affected", lit(True)
    )
    # Recompute previously restated months so they revert if their change has since been superseded.
    restated_expr = (
        "lines_after != lines_before OR sales_after != sales_before AS affected"
    )
    baseline_exprs = "lines_before AS lines", "sales_before AS sales"
    existing = report.read().selectExpr("*", *baseline_exprs, restated_expr)
    months = (
        existing.unionByName(deltas, allowMissingColumns=True)
        .groupBy(MONTH_KEY)
        .agg(
            sum_counts("lines_before").alias("lines_before"),
            total("sales_before").alias("sales_before"),
            sum_counts("lines").alias("lines_after"),
            total("sales").alias("sales_after"),
            bool_or("affected").alias("affected"),
        )
    )
    is_empty = expr("lines_before = 0 AND lines_after = 0")
    report.upsert(
        months.filter("affected").drop("affected").withColumn(DELETED, is_empty)
    )


def _sum_signed_by_month(signed_lines: DataFrame) -> DataFrame:
    """Sum line counts and sales by month, adding or subtracting each line by its ``sign``."""
    dated = signed_lines.filter("order_date IS NOT NULL").withColumns(
        calendar_parts("order_date")
    )
    return dated.groupBy(MONTH_KEY).agg(
        F.sum("sign").alias("lines"), total(known("sales") * col("sign")).alias("sales")
    )


def merge_order_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the change log into a stored copy of the order history and return the result."""
    folder = folder or new_scratch_folder(spark, "merged-history")
    table = KeyedTable(spark, folder, ["row_id"])
    table.start_from(read_table(spark, data_dir, "order_history"))
    merge_changes(table, read_table(spark, data_dir, "order_changes"))
    return table.read()


def refresh_monthly_sales(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Refresh the stored monthly sales report and return its original and restated totals."""
    folder = folder or new_scratch_folder(spark, "monthly-report")
    history = read_table(spark, data_dir, "order_history")
    report = KeyedTable(spark, folder, MONTH_KEY)
    report.start_from(build_initial_monthly_report(history))
    restate_monthly_report(
        report, history, read_table(spark, data_dir, "order_changes")
    )
    return report.read()
