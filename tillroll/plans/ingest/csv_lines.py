"""Parse and validate CSV files stored as a table of numbered lines.

The input has ``file_name``, ``line_no`` and ``line_text``; line 1 of a file is its header. Lines
are processed independently, so file size is not a constraint.
"""

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    isnotnull,
    isnull,
    lit,
    translate,
    when,
)

from tillroll.functions.columns import all_of
from tillroll.functions.parsing import type_name_for_rank, infer_type_rank
from tillroll.operators.cleaning import parse_dates
from tillroll.operators.joins import Lookup
from tillroll.scratch import new_scratch_folder
from tillroll.session import run_concurrently
from tillroll.sources.csv_files import (
    field_count,
    has_unclosed_quote,
    cast_numeric_fields,
    split_fields,
)
from tillroll.sources.schemas import DATE_COLUMNS, ORDER_COLUMNS
from tillroll.sources.tables import read_table, save_table

log = logging.getLogger(__name__)

LINEAGE_COLUMNS = ("file_name", "line_no")


def filter_record_lines(csv_lines: DataFrame) -> DataFrame:
    """Return the record lines, excluding blank lines and the first line of each file."""
    return csv_lines.filter("line_no > 1 AND trim(line_text) != ''")


def parse_typed_records(lines: DataFrame) -> DataFrame:
    """Parse lines into typed order columns with lineage; invalid numbers and dates become null."""
    return _with_parsed_fields(lines).select(*LINEAGE_COLUMNS, *ORDER_COLUMNS)


def infer_file_schemas(csv_lines: DataFrame) -> DataFrame:
    """Infer the narrowest type and count non-null values for each column in each file's header."""
    headers = csv_lines.filter("line_no = 1").withColumn(
        "headings", field_count("line_text")
    )
    max_fields = headers.agg(F.max("headings")).first()[0] or 1
    lines = headers.unionByName(
        filter_record_lines(csv_lines), allowMissingColumns=True
    )
    split = lines.withColumn(
        "fields", split_fields("line_text", [f"_{n}" for n in range(max_fields)])
    )
    values = split.selectExpr(
        "file_name", "headings", "posexplode(array(fields.*)) AS (n, text)"
    )

    header_name = when(col("n") < col("headings"), coalesce("text", lit("")))
    value = when(isnull("headings"), col("text"))
    # Group by header name to keep strings out of the aggregation buffer, where they force a sort.
    partial_stats = values.groupBy("file_name", "n", header_name.alias("heading")).agg(
        F.max(infer_type_rank(value)).alias("width"), count(value).alias("filled")
    )
    column_stats = partial_stats.groupBy(
        "file_name", (col("n") + 1).alias("position")
    ).agg(
        translate(F.max("heading"), " ", "_").alias("column_name"),
        type_name_for_rank(F.max("width")).alias("inferred_type"),
        F.sum("filled").alias("filled"),
    )
    return column_stats.filter("column_name IS NOT NULL")


def validate_lines(csv_lines: DataFrame) -> DataFrame:
    """Return each record's typed columns, raw text and first rejection ``reason``, if any."""
    headers = (
        csv_lines.filter("line_no = 1")
        .drop("line_no")
        .withColumn("is_header", lit(True))
    )
    lines = Lookup(headers, ["file_name", "line_text"]).join(
        filter_record_lines(csv_lines), "left"
    )

    def parsed_or_null(*names: str) -> Column:
        return all_of(col("fields")[name].isNull() | isnotnull(name) for name in names)

    reason = (
        when(col("is_header"), "header")
        .when(has_unclosed_quote("line_text"), "quoting")
        .when(field_count("line_text") != len(ORDER_COLUMNS), "field_count")
        .when(~parsed_or_null("row_id", "postal_code", "sales"), "bad_number")
        .when(isnan("sales") | (F.abs("sales") == math.inf), "bad_number")
        .when(~parsed_or_null(*DATE_COLUMNS), "bad_date")
    )
    validated = _with_parsed_fields(lines).withColumn("reason", reason)
    return validated.select(*LINEAGE_COLUMNS, *ORDER_COLUMNS, "reason", "line_text")


def load_with_quarantine(csv_lines: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Save valid lines as typed records and quarantine invalid lines as raw text.

    Writes the ``status=accepted`` and ``status=quarantined`` partitions in one pass and returns
    them keyed by status. The load fails unless their row counts sum to the input record count.
    """
    is_valid = isnull("reason")
    validated = validate_lines(csv_lines).withColumns(
        {
            "status": when(is_valid, "accepted").otherwise("quarantined"),
            "line_text": when(~is_valid, col("line_text")),
        }
    )
    saved = save_table(validated, folder, partition_by=["status"], rebalance=False)
    columns_by_status = {
        "accepted": ORDER_COLUMNS,
        "quarantined": ("reason", "line_text"),
    }
    outputs = {
        status: saved.filter(col("status") == status).select(*LINEAGE_COLUMNS, *columns)
        for status, columns in columns_by_status.items()
    }
    to_count = outputs | {"checked": filter_record_lines(csv_lines)}
    counts = run_concurrently(
        saved.sparkSession, {name: df.count for name, df in to_count.items()}
    )
    log.info("CSV lines: %s", counts)
    if counts["accepted"] + counts["quarantined"] != counts["checked"]:
        raise RuntimeError(f"accepted and quarantined lines don't add up: {counts}")
    return outputs


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` struct of raw strings and the typed order columns parsed from it."""
    split = lines.withColumn("fields", split_fields("line_text", ORDER_COLUMNS))
    return parse_dates(cast_numeric_fields(split.select("*", "fields.*")), DATE_COLUMNS)


def csv_typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the received CSV lines into typed order lines with source file and line number."""
    return parse_typed_records(
        filter_record_lines(read_table(spark, data_dir, "order_csv_lines"))
    )


def csv_schema_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each received file's schema to detect numeric columns that would load as strings."""
    return infer_file_schemas(read_table(spark, data_dir, "order_csv_lines"))


def csv_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the valid CSV lines and return the quarantined lines with their rejection reasons."""
    folder = folder or new_scratch_folder(spark, "csv-load")
    csv_lines = read_table(spark, data_dir, "order_csv_lines")
    return load_with_quarantine(csv_lines, folder)["quarantined"]
