"""Recency, frequency and monetary (RFM) metrics per customer, and marketing rules based on them.

There are two scales. On the *plain* scale, a customer with n lines has frequency n and their total
sales as monetary value. The *paired* scale aggregates over all ordered pairs of their lines, giving
n * n and n times the sales; the segmentation and the rule thresholds use this scale. No self-join
is needed: both scales are derived from one aggregate per customer.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    datediff,
    format_string,
    lit,
    raise_error,
    unix_date,
)

from tillroll.functions.amounts import cents, known, total
from tillroll.functions.strategy import marketing_strategy
from tillroll.operators.quantiles import exact_quantiles
from tillroll.operators.scaling import Scaler
from tillroll.scratch import materialize, new_scratch_folder
from tillroll.sources.tables import read_table, save_table

RFM_METRICS = ("recency", "frequency", "monetary")
QUINTILES = [0.2, 0.4, 0.6, 0.8]
EXACT_FREQUENCY_SETTING = "spark.tillroll.rfm.exactFrequency"

# Aggregate function per column for merging partial totals.
TOTALS_AGGREGATORS = {"last_order_date": F.max, "lines": F.sum, "sales": total}


def latest(df: DataFrame, date_column: str = "order_date") -> Column:
    """Return the maximum of ``date_column`` as a scalar subquery."""
    return df.agg(F.max(date_column)).scalar()


def customer_totals(lines: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Aggregate last order date, line count and sales by customer and any ``group_cols``.

    Lines without a customer are grouped under a null id, since they may contain the latest date.
    """
    return lines.groupBy(*group_cols, "customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        count("*").alias("lines"),
        total(known("sales")).alias("sales"),
    )


def with_rfm_metrics(
    totals: DataFrame, as_of: Column, paired: bool = True
) -> DataFrame:
    """Add RFM metrics for the date ``as_of`` to ``totals``, dropping null customer ids.

    The paired frequency is a decimal, since a large account's squared line count overflows 64 bits.
    """
    line_count, sales = col("lines"), col("sales")
    decimal_count = line_count.cast("decimal(18,0)")
    return totals.filter("customer_id IS NOT NULL").withColumns(
        {
            "recency": datediff(as_of, "last_order_date"),
            "frequency": decimal_count * decimal_count if paired else line_count,
            "monetary": line_count * sales if paired else sales,
        }
    )


def customer_measures(lines: DataFrame, paired: bool = True) -> DataFrame:
    """Compute RFM as of the latest order date; recency is null if a customer has no dated lines."""
    return with_rfm_metrics(customer_totals(lines), latest(lines), paired)


def get_customers_with_complete_rfm(lines: DataFrame, paired: bool = True) -> DataFrame:
    """Return the id and RFM metrics of customers whose three metrics are all non-null."""
    customers = customer_measures(lines, paired).filter("last_order_date IS NOT NULL")
    return customers.select("customer_id", *RFM_METRICS)


def select_rfm_output(
    customers: DataFrame, *extra_cols: str, exact_frequency: bool | None = None
) -> DataFrame:
    """Select the customer id, RFM metrics and ``extra_cols`` for output.

    Frequency is cast to bigint, which fits the square of up to 3.04 billion lines; a larger account
    fails the query. With ``exact_frequency``, which defaults to the session's
    ``EXACT_FREQUENCY_SETTING``, it stays a decimal, as it is in all saved tables.
    """
    if exact_frequency is None:
        exact_frequency = (
            customers.sparkSession.conf.get(EXACT_FREQUENCY_SETTING, "false").lower()
            == "true"
        )
    frequency = col("frequency")
    if not exact_frequency:
        hint = f"set {EXACT_FREQUENCY_SETTING} to true, or pass exact_frequency=True"
        error_message = format_string(
            f"the frequency %s doesn't fit a bigint: {hint}", frequency
        )
        frequency = coalesce(frequency.try_cast("bigint"), raise_error(error_message))
    return customers.withColumn("frequency", frequency).select(
        "customer_id", *RFM_METRICS, *extra_cols
    )


def summarize_segments(customers: DataFrame) -> DataFrame:
    """Return mean RFM metrics and customer count per ``segment`` (cluster or market segment)."""
    means = [avg(col(name).cast("double")).alias(f"avg_{name}") for name in RFM_METRICS]
    return customers.groupBy("segment").agg(*means, count("*").alias("customer_count"))


def compute_plain_rfm_with_orders(lines: DataFrame) -> DataFrame:
    """Compute plain RFM metrics and the distinct order count for each customer."""
    order_totals = customer_totals(lines, "order_id")
    agg_exprs = [
        agg_func(name).alias(name) for name, agg_func in TOTALS_AGGREGATORS.items()
    ]
    totals = order_totals.groupBy("customer_id").agg(
        *agg_exprs, count("order_id").alias("orders")
    )
    return select_rfm_output(
        with_rfm_metrics(totals, latest(lines), paired=False), "orders"
    )


def summarize_market_segments(lines: DataFrame) -> DataFrame:
    """Average RFM metrics by market segment, counting customers in every segment they appear in."""
    memberships = lines.select("customer_id", "segment").distinct()
    return summarize_segments(customer_measures(lines).join(memberships, "customer_id"))


def save_campaign_lists(lines: DataFrame, path: str) -> DataFrame:
    """Assign each customer a ``strategy`` and write to ``path``, partitioned by strategy."""
    strategy = marketing_strategy("recency", "frequency").alias("strategy")
    customers = customer_measures(lines).select("customer_id", *RFM_METRICS, strategy)
    return save_table(customers, path, partition_by=["strategy"], rebalance=False)


def compute_quintile_scores(lines: DataFrame) -> DataFrame:
    """Score customers from 1 (worst) to 5 (best) by quintile on each plain RFM metric.

    Each fifth of customers that is strictly worse adds one point. This is equivalent to the value
    exceeding that quintile, so twelve cut points replace three global sorts of all customers.
    """
    totals = customer_totals(lines).filter(
        "customer_id IS NOT NULL AND last_order_date IS NOT NULL"
    )
    metrics = {
        "r": unix_date("last_order_date"),
        "f": col("lines"),
        "m": cents("sales"),
    }
    customers = materialize(totals.withColumns(metrics).select("customer_id", *metrics))
    scores = {
        f"{name}_score": 1
        + sum((col(name) > lit(cutoff)).cast("int") for cutoff in cutoffs)
        for name, cutoffs in exact_quantiles(
            customers, dict.fromkeys(metrics, QUINTILES)
        ).items()
    }
    rfm_code = concat(*[col(name).cast("string") for name in scores])
    return customers.withColumns(scores).select(
        "customer_id", *scores, rfm_code.alias("rfm_code")
    )


def rfm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM metrics on the paired scale used for segmentation."""
    lines = read_table(spark, data_dir, "order_history")
    return select_rfm_output(customer_measures(lines))


def rfm_values_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM metrics and order count, counting every line once."""
    return compute_plain_rfm_with_orders(read_table(spark, data_dir, "order_history"))


def rfm_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the paired RFM metrics to z-scores for clustering."""
    customers = materialize(
        get_customers_with_complete_rfm(read_table(spark, data_dir, "order_history"))
    )
    scaler = Scaler.fit(customers, RFM_METRICS)
    return scaler.transform(customers).select("customer_id", *scaler.outputs)


def rfm_by_market_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean RFM metrics of the customers in each market segment."""
    return summarize_market_segments(read_table(spark, data_dir, "order_history"))


def customer_strategy(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write one campaign list per marketing strategy and return each customer's assignment."""
    folder = folder or new_scratch_folder(spark, "campaign-lists")
    lines = read_table(spark, data_dir, "order_history")
    return select_rfm_output(save_campaign_lists(lines, folder), "strategy")


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return compute_quintile_scores(read_table(spark, data_dir, "order_history"))
