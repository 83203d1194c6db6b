"""Time series over integer-indexed periods: days, months or quarters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lag, lead, sequence, when


def fill_gaps(
    df: DataFrame,
    by: Sequence[str],
    period_col: str,
    last: Column,
    first: Column | None = None,
) -> DataFrame:
    """Add rows for missing periods from ``first`` (default: each series' start) through ``last``.

    ``df`` must have at most one row per series and integer ``period_col``, so series length is
    bounded by the calendar. All other columns are null in the added rows.
    """
    window = Window.partitionBy(*by).orderBy(period_col)
    current_period = col(period_col)
    start = current_period
    if first is not None:
        start = when(lag(period_col).over(window).isNull(), first).otherwise(
            current_period
        )
    end = coalesce(lead(period_col).over(window) - 1, last)
    expanded = df.withColumn("_covers", sequence(start, end))
    expanded = expanded.select(*df.columns, explode("_covers").alias("_period"))
    is_original = col("_period") == current_period
    value_cols = [name for name in df.columns if name not in (*by, period_col)]
    return expanded.select(
        *by,
        col("_period").alias(period_col),
        *[when(is_original, col(name)).alias(name) for name in value_cols],
    )
