"""Cleaning job: convert the order CSV files into the cleaned Parquet table."""

import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from tillroll.functions.amounts import known, sum_counts
from tillroll.operators.cleaning import (
    FENCE_FACTOR,
    deduplicate_with_counts,
    parse_dates,
)
from tillroll.plans.quality.missing import count_nulls_before_after_fill
from tillroll.plans.quality.thresholds import Thresholds
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.csv_files import read_header, read_order_files
from tillroll.sources.schemas import DATE_COLUMNS, require_order_columns, stored_name
from tillroll.sources.tables import save_table, stage

log = logging.getLogger(__name__)

_RECORD_COUNT_COL = "_copies"


@dataclass(frozen=True)
class CleaningReport:
    """Data quality metrics. ``outliers``, ``no_amount`` and ``kept`` sum to ``unique_records``."""

    schema: dict[str, str]
    nulls_before_fill: dict[str, int]
    nulls_after_fill: dict[str, int]
    thresholds: Thresholds
    total_records: int
    unique_records: int
    duplicate_records: int
    outliers: int
    no_amount: int
    kept: int


def clean_orders(
    spark: SparkSession,
    source: str,
    target: str,
    header: Sequence[str] | None = None,
    strict_dates: bool = False,
    fence_factor: float = FENCE_FACTOR,
) -> CleaningReport:
    """Clean the CSV files under ``source`` and overwrite the Parquet table at ``target``.

    Drops exact duplicates, parses order dates, imputes missing postal codes with the median, and
    keeps only records with an amount within ``fence_factor`` interquartile ranges of the quartiles.
    Output columns use the header names with spaces replaced by underscores; extra columns pass
    through with inferred types. Returns the report, which is also saved with the table.

    Unless ``header`` is given, it is read from the files and must match across all of them.
    With ``strict_dates``, an unparseable date fails the job before ``target`` is modified.
    The CSV data is shuffled once; all later passes read the staged, deduplicated records.
    """
    if not 0 <= fence_factor < math.inf:
        raise ValueError(
            f"the fence factor must be a finite number from 0 up, not {fence_factor}"
        )
    files.require_input(spark, source)
    files.require_disjoint_paths(spark, source, target)
    fields = header or read_header(spark, source)
    require_order_columns(fields, f"the header in {source}")
    raw_df = read_order_files(spark, source, fields, check_headers=header is None)
    counted_df = stage(
        deduplicate_with_counts(raw_df, counter=_RECORD_COUNT_COL), "unique-records"
    )
    unique_df = counted_df.drop(_RECORD_COUNT_COL)
    if strict_dates:
        parse_dates(unique_df, DATE_COLUMNS, strict=True).agg(
            *map(F.max, DATE_COLUMNS)
        ).first()

    thresholds = Thresholds.of(unique_df, fence_factor)
    cleaned_df = thresholds.apply(unique_df).toDF(*map(stored_name, fields))
    postal_codes_filled = thresholds.median_postal_code is not None
    results = run_concurrently(
        spark,
        {
            "table": partial(save_table, cleaned_df, target),
            "nulls": count_nulls_before_after_fill(
                unique_df, postal_codes_filled
            ).collect,
            "counts": _compute_record_counts(counted_df, thresholds).first,
        },
    )
    report = CleaningReport(
        schema=dict(raw_df.toDF(*fields).dtypes),
        nulls_before_fill={
            row.column_name: row.nulls_before for row in results["nulls"]
        },
        nulls_after_fill={row.column_name: row.nulls_after for row in results["nulls"]},
        thresholds=thresholds,
        **results["counts"].asDict(),
    )
    files.save_report(spark, target, asdict(report))
    log.info("cleaned %s into %s: %s", source, target, report)
    return report


def _compute_record_counts(counted_df: DataFrame, thresholds: Thresholds) -> DataFrame:
    within_bounds = thresholds.fences.keeps("sales")
    return counted_df.agg(
        sum_counts(_RECORD_COUNT_COL).alias("total_records"),
        count("*").alias("unique_records"),
        (sum_counts(_RECORD_COUNT_COL) - count("*")).alias("duplicate_records"),
        count_if(~within_bounds).alias("outliers"),
        count_if(known("sales").isNull()).alias("no_amount"),
        count_if(within_bounds).alias("kept"),
    )
