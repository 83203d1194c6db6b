"""Incremental ingestion of CSV files from a landing folder."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit, replace, url_decode

from tillroll.functions.amounts import known, total
from tillroll.operators.cleaning import parse_dates
from tillroll.sources.csv_files import stream_order_files
from tillroll.sources.schemas import DATE_COLUMNS, ORDER_HEADER, require_order_columns
from tillroll.streaming.runner import append_to_table


def land_order_files(
    spark: SparkSession,
    source: str,
    folder: str,
    file_name: Column | None = None,
    check_headers: bool = True,
    header: Sequence[str] = ORDER_HEADER,
) -> DataFrame:
    """Append the typed records of each file under ``source`` that hasn't been ingested yet.

    Returns all ingested records, each tagged with its source file name. For exports split across
    several files, override that name with ``file_name``, an expression over ``_metadata``.

    Fields map to ``header`` by position, and extra columns are kept as strings. A header mismatch
    fails the batch to avoid loading data into the wrong columns.
    ``check_headers=False`` skips this validation and assumes the field order is correct.
    """
    require_order_columns(header, "the declared header")
    if file_name is None:
        # The metadata file name is URI-encoded. Escape "+" so it isn't decoded as a space.
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    records_df = stream_order_files(spark, source, file_name, header, check_headers)
    return append_to_table(parse_dates(records_df, DATE_COLUMNS), folder)


def summarize_landed_files(landed_df: DataFrame) -> DataFrame:
    """Return each file's record count, date range, total sales and missing date/amount counts."""
    return landed_df.groupBy("file_name").agg(
        count("*").alias("records"),
        count_if(isnull("order_date")).alias("no_date"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        count_if(known("sales").isNull()).alias("no_amount"),
        total(known("sales")).alias("total_sales"),
    )
