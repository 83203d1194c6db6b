"""Exact profiles of the fact table and a stratified sample for manual exploration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from tillroll.operators.profiling import (
    categorical_profile,
    missing_profile,
    numeric_profile,
)
from tillroll.operators.sampling import physical_row_id, stratified_sample
from tillroll.plans.star.schema import FACT_COLUMNS, build_fact_table
from tillroll.sources.tables import read_table


def exploration_sample(lines: DataFrame, one_in: int = 100, seed: int = 1) -> DataFrame:
    """Sample one in ``one_in`` fact rows per year and region, with ``stratum_lines`` for weighting.

    ``lines`` must come from a Parquet table, where even duplicate rows have distinct physical ids.
    """
    rows = lines.withColumns(
        {"year": year("order_date"), "position": physical_row_id()}
    )
    rows = rows.select("row_id", *FACT_COLUMNS, "region", "year", "position")
    sampled = stratified_sample(rows, ["year", "region"], "position", one_in, seed)
    return sampled.drop("year", "position").withColumnRenamed(
        "stratum_rows", "stratum_lines"
    )


def fact_profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact column's type, non-missing count and share of missing values."""
    return missing_profile(
        build_fact_table(read_table(spark, data_dir, "order_history"))
    )


def fact_profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles of the numeric fact columns."""
    return numeric_profile(
        build_fact_table(read_table(spark, data_dir, "order_history"))
    )


def fact_profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, distinct count and mode of the fact table's id and date columns."""
    return categorical_profile(
        build_fact_table(read_table(spark, data_dir, "order_history"))
    )


def fact_exploration_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 1% sample of the fact table, stratified by year and region."""
    return exploration_sample(read_table(spark, data_dir, "order_history"))
