"""Customer lifecycle: snapshots, strategy transitions, cohort retention and purchase intervals.

Lines are aggregated to one row per customer and period before any window function, so the number
of periods bounds the window partition size even for the largest account.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    datediff,
    first,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from tillroll.functions.amounts import total
from tillroll.functions.dates import (
    month_index,
    month_start,
    quarter_end,
    quarter_index,
)
from tillroll.functions.strategy import LAPSED_AFTER_DAYS, marketing_strategy
from tillroll.operators.quantiles import quantile
from tillroll.operators.series import fill_gaps
from tillroll.plans.customers.rfm import customer_totals, latest
from tillroll.sources.tables import read_table

DAYS_PER_YEAR = 365


def filter_valid_purchases(lines: DataFrame) -> DataFrame:
    """Return the lines with a non-null customer id and order date."""
    return lines.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")


def compute_current_and_prior_totals(lines: DataFrame, lookback_days: int) -> DataFrame:
    """Compute customer totals as of the latest order date and ``lookback_days`` earlier.

    The resulting ``now`` and ``then`` columns are structs of ``as_of``, ``last_order_date``,
    ``lines`` and ``sales``, computed in a single pass.
    """
    max_epoch_day = lines.agg(F.max(unix_date("order_date"))).first()[0]
    latest_date = date_from_unix_date(lit(max_epoch_day))

    def totals_as_of(as_of: Column) -> Column:
        in_range = col("order_date") <= as_of
        return struct(
            as_of.alias("as_of"),
            F.max(when(in_range, col("order_date"))).alias("last_order_date"),
            count_if(in_range).alias("lines"),
            total(when(in_range, col("sales"))).alias("sales"),
        )

    prior = totals_as_of(date_sub(latest_date, lookback_days))
    current = totals_as_of(latest_date)
    return (
        filter_valid_purchases(lines)
        .groupBy("customer_id")
        .agg(prior.alias("then"), current.alias("now"))
    )


def build_quarterly_snapshots(lines: DataFrame) -> DataFrame:
    """Return each customer's plain RFM metrics at every quarter end since their first purchase."""
    quarters = customer_totals(
        filter_valid_purchases(lines), quarter_index("order_date").alias("quarter")
    )
    quarters = fill_gaps(
        quarters, ["customer_id"], "quarter", quarter_index(latest(lines))
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("quarter")
    as_of = quarter_end("quarter")
    return quarters.select(
        "customer_id",
        as_of.alias("as_of"),
        datediff(as_of, F.max("last_order_date").over(cumulative_window)).alias(
            "recency"
        ),
        F.sum("lines").over(cumulative_window).alias("frequency"),
        F.sum("sales").over(cumulative_window).alias("monetary"),
    )


def count_strategy_transitions(
    lines: DataFrame, lookback_days: int = DAYS_PER_YEAR
) -> DataFrame:
    """Count customers per strategy transition and sum their sales over the lookback period.

    ``absent`` means no purchase yet, and ``none`` means no strategy rule matched.
    """

    def assign_strategy(totals: Column) -> Column:
        recency = datediff(totals["as_of"], totals["last_order_date"])
        strategy = coalesce(
            marketing_strategy(recency, totals["lines"] ** 2), lit("none")
        )
        return when(totals["lines"] == 0, "absent").otherwise(strategy)

    prior, current = col("then"), col("now")
    sales_since = total(current["sales"] - prior["sales"])
    transitions = (
        compute_current_and_prior_totals(lines, lookback_days)
        .groupBy(
            assign_strategy(prior).alias("strategy_before"),
            assign_strategy(current).alias("strategy_now"),
        )
        .agg(count("*").alias("customers"), sales_since.alias("sales_since"))
    )
    share = col("customers") / F.sum("customers").over(
        Window.partitionBy("strategy_before")
    )
    return transitions.select(
        "strategy_before",
        "strategy_now",
        "customers",
        share.alias("share"),
        "sales_since",
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for each first-purchase cohort."""
    months = customer_totals(
        filter_valid_purchases(lines), month_index("order_date").alias("month")
    )
    activity = (
        months.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), total("sales").alias("total_sales"))
    )
    activity = fill_gaps(activity, ["cohort"], "month", month_index(latest(lines)))
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return activity.fillna(0, ["active_customers", "total_sales"]).select(
        month_start("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "total_sales",
    )


def compute_purchase_intervals(lines: DataFrame) -> DataFrame:
    """Summarize days between purchases per customer; ``comebacks`` counts reactivations."""
    customer_window = Window.partitionBy("customer_id")
    purchase_dates = (
        filter_valid_purchases(lines).select("customer_id", "order_date").distinct()
    )
    previous_date = lag("order_date").over(customer_window.orderBy("order_date"))
    gaps = purchase_dates.withColumn(
        "gap", datediff("order_date", previous_date)
    ).withColumns(
        {
            "values_so_far": count("gap").over(customer_window.orderBy("gap")),
            "values_in_all": count("gap").over(customer_window),
        }
    )
    customers = gaps.groupBy("customer_id").agg(
        count("*").alias("purchase_days"),
        avg("gap").alias("avg_gap"),
        quantile("gap", 0.5).alias("median_gap"),
        F.max("gap").alias("max_gap"),
        count_if(col("gap") >= LAPSED_AFTER_DAYS).alias("comebacks"),
        F.max("order_date").alias("last_day"),
    )
    return customers.withColumn("recency", datediff(latest(lines), "last_day")).drop(
        "last_day"
    )


def rfm_quarter_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value as of every quarter end."""
    return build_quarterly_snapshots(read_table(spark, data_dir, "order_history"))


def strategy_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize customer transitions between marketing strategies over the last year."""
    return count_strategy_transitions(read_table(spark, data_dir, "order_history"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by month for each monthly acquisition cohort."""
    return compute_cohort_retention(read_table(spark, data_dir, "order_history"))


def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase interval statistics, to help time reactivation."""
    return compute_purchase_intervals(read_table(spark, data_dir, "order_history"))
