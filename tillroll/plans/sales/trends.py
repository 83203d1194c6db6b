"""Sales time series on a gap-filled calendar: growth, moving averages and forecasting.

Order lines are aggregated by series and period first, so window partition sizes are bounded by the
number of calendar periods.
"""

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    date_from_unix_date,
    expr,
    floor,
    lag,
    lit,
    pmod,
    posexplode,
    row_number,
    trunc,
    unix_date,
    when,
)

from tillroll.functions.amounts import share, total
from tillroll.functions.dates import month_index, month_start
from tillroll.operators.joins import null_safe_join
from tillroll.operators.series import fill_gaps
from tillroll.scratch import materialize
from tillroll.sources.tables import read_table

MOVING_AVERAGE_DAYS = (7, 28)
# Separating trend from seasonality requires two observations of every calendar month.
MIN_FORECAST_MONTHS = 24


def build_sales_series(
    lines_df: DataFrame, group_col: str, period: Column
) -> DataFrame:
    """Aggregate line counts and sales by ``group_col`` and integer ``period``.

    Missing periods are zero-filled across the table's full date range.
    """
    dated_df = lines_df.filter("order_date IS NOT NULL").withColumn("period", period)
    sparse_df = dated_df.groupBy(group_col, "period").agg(
        count("*").alias("lines"), total("sales").alias("total_sales")
    )
    start, end = (dated_df.agg(agg_fn("period")).scalar() for agg_fn in (F.min, F.max))
    return fill_gaps(sparse_df, [group_col], "period", end, start).fillna(
        0, ["lines", "total_sales"]
    )


def compute_monthly_growth(lines_df: DataFrame, group_col: str) -> DataFrame:
    """Compute monthly and year-to-date sales, with month-over-month and year-over-year ratios."""
    window = Window.partitionBy(group_col).orderBy("period")
    ytd_window = Window.partitionBy(group_col, floor(col("period") / 12)).orderBy(
        "period"
    )
    monthly_df = build_sales_series(
        lines_df, group_col, month_index("order_date")
    ).withColumns(
        {
            "prior_month": lag("total_sales", 1).over(window),
            "prior_year": lag("total_sales", 12).over(window),
        }
    )
    return monthly_df.select(
        group_col,
        month_start("period").alias("order_month"),
        "total_sales",
        F.sum("total_sales").over(ytd_window).alias("year_to_date"),
        share("total_sales", "prior_month").alias("ratio_prior_month"),
        share("total_sales", "prior_year").alias("ratio_prior_year"),
    )


def compute_daily_trend(lines_df: DataFrame, group_col: str) -> DataFrame:
    """Compute daily sales with moving averages, which are null until a full window is available."""
    window = Window.partitionBy(group_col).orderBy("period")

    def moving_average(days: int) -> Column:
        mean = avg("total_sales").over(window.rowsBetween(1 - days, 0))
        return when(row_number().over(window) >= days, mean).alias(f"avg_{days}")

    return build_sales_series(lines_df, group_col, unix_date("order_date")).select(
        group_col,
        date_from_unix_date("period").alias("order_date"),
        "lines",
        "total_sales",
        *map(moving_average, MOVING_AVERAGE_DAYS),
    )


def forecast_next_year(
    lines_df: DataFrame, group_cols: Sequence[str], held_out: int = 0
) -> DataFrame:
    """Forecast twelve months per series using a linear trend with monthly seasonal levels.

    The least squares fit has a closed form. With each month index centred on the mean index of the
    same calendar month across all years, the slope is sum(centred * sales) / sum(centred ** 2), and
    each level is that calendar month's mean sales. Months without order lines contribute zero to
    the sales sums, so no gap filling is needed.

    The table's last ``held_out`` months are excluded from the fit and treated as future months, so
    a series that starts in the holdout period gets a forecast of zero.
    """
    dated_df = lines_df.filter("order_date IS NOT NULL").withColumn(
        "month", month_index("order_date")
    )
    train_start, train_end = dated_df.agg(
        F.min("month"), F.max("month") - held_out
    ).first()
    if train_start is None or train_end - train_start + 1 < MIN_FORECAST_MONTHS:
        null_cols = "date(NULL) AS forecast_month", "double(NULL) AS forecast_sales"
        return lines_df.selectExpr(*group_cols, *null_cols).filter("false")

    # Entry n holds the training months with the same calendar month as train_end + 1 + n.
    seasons = [
        range(train_end - 11 + offset, train_start - 1, -12) for offset in range(12)
    ]
    sum_of_squares = sum(
        (month - fmean(months)) ** 2 for months in seasons for month in months
    )
    mean_month = lit([fmean(months) for months in seasons])[col("ahead")]
    num_years = lit([len(months) for months in seasons])[col("ahead")]

    train_sales = when(col("month") <= train_end, total("sales")).otherwise(0)
    monthly_df = dated_df.groupBy(*group_cols, "month").agg(train_sales.alias("sales"))
    monthly_df = monthly_df.withColumn(
        "ahead", pmod(col("month") - train_end - 1, lit(12))
    )
    season_sums = [expr(f"sum(if(ahead = {offset}, sales, 0))") for offset in range(12)]
    models_df = monthly_df.groupBy(*group_cols).agg(
        (F.sum((col("month") - mean_month) * col("sales")) / sum_of_squares).alias(
            "slope"
        ),
        array(*season_sums).alias("season_sums"),
    )
    horizon_df = models_df.select(
        "*", posexplode("season_sums").alias("ahead", "season_sum")
    )
    month = col("ahead") + train_end + 1
    return horizon_df.select(
        *group_cols,
        month_start(month).alias("forecast_month"),
        (col("season_sum") / num_years + col("slope") * (month - mean_month)).alias(
            "forecast_sales"
        ),
    )


def backtest_forecast(lines_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Backtest each series' forecast using the last twelve months as a holdout set.

    Returns mean monthly sales and the mean absolute errors of the forecast and of a seasonal naive
    baseline (the same month a year earlier). Both methods predict 0 for a new series.
    """
    dated_df = lines_df.filter("order_date IS NOT NULL")
    monthly_df = dated_df.groupBy(
        *group_cols, trunc("order_date", "month").alias("order_date")
    )
    monthly_df = materialize(monthly_df.agg(total("sales").alias("sales")))
    backtest_df = forecast_next_year(monthly_df, group_cols, held_out=12)
    for col_name, lag_months in ("actual", 0), ("year_before", 12):
        month = add_months("order_date", lag_months).alias("forecast_month")
        sales_df = monthly_df.select(*group_cols, month, col("sales").alias(col_name))
        backtest_df = null_safe_join(
            backtest_df, sales_df, [*group_cols, "forecast_month"], "left"
        ).fillna(0, [col_name])
    return backtest_df.groupBy(*group_cols).agg(
        expr("avg(actual) AS mean_sales"),
        expr("avg(abs(forecast_sales - actual)) AS forecast_error"),
        expr("avg(abs(year_before - actual)) AS year_before_error"),
    )


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by category, with month-over-month and year-over-year ratios."""
    return compute_monthly_growth(
        read_table(spark, data_dir, "order_history"), "category"
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales by region, with 7-day and 28-day moving averages."""
    return compute_daily_trend(read_table(spark, data_dir, "order_history"), "region")


def monthly_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of sales by region and sub-category from trend and seasonality."""
    lines_df = read_table(spark, data_dir, "order_history")
    return forecast_next_year(lines_df, ["region", "sub_category"])


def sales_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report forecast error over the last twelve months, to identify reliably forecast series."""
    lines_df = read_table(spark, data_dir, "order_history")
    return backtest_forecast(lines_df, ["region", "sub_category"])
