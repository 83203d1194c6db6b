"""Order value and shipping delay statistics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, trunc, try_divide, when, year

from tillroll.functions.amounts import total
from tillroll.operators.cleaning import parse_dates
from tillroll.operators.quantiles import quantile
from tillroll.operators.ranking import add_running_totals
from tillroll.sources.tables import read_table


def summarize_order_values(lines: DataFrame, group_col: str) -> DataFrame:
    """Return order count, mean size and exact order value quantiles per year and ``group_col``."""
    group_cols = ["year", group_col]
    orders = (
        lines.filter("order_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy(year("order_date").alias("year"), group_col, "order_id")
        .agg(count("*").alias("lines"), total("sales").alias("value"))
    )
    value_counts = orders.groupBy(*group_cols, "value").agg(
        count("*").alias("orders"), F.sum("lines").alias("lines")
    )
    ranked = add_running_totals(
        value_counts, ["value"], {"values": col("orders")}, group_cols
    )
    order_count = F.sum("orders")
    return ranked.groupBy(group_cols).agg(
        order_count.alias("orders"),
        (F.sum("lines") / order_count).alias("avg_lines"),
        (total(col("value") * col("orders")) / order_count).alias("avg_value"),
        quantile("value", 0.5).alias("median_value"),
        quantile("value", 0.9).alias("p90_value"),
        F.max("value").alias("max_value"),
    )


def summarize_shipping_delays(lines: DataFrame, group_col: str) -> DataFrame:
    """Summarize days to shipment per ``group_col`` and order month, with exact quantiles.

    Lines with no valid ship date, or shipped before the order date, are counted but excluded from
    the statistics. Delays are whole days, so their cardinality is low enough to rank in a window.
    """
    group_cols = [group_col, "order_month"]
    parsed = parse_dates(lines.filter("order_date IS NOT NULL"), ["ship_date"])
    delays = parsed.groupBy(
        group_col,
        trunc("order_date", "month").alias("order_month"),
        datediff("ship_date", "order_date").alias("delay"),
    ).count()
    delay = col("delay")
    conditions = {
        "shipped": delay >= 0,
        "shipped_early": delay < 0,
        "no_ship_date": delay.isNull(),
    }
    delays = delays.withColumns(
        {
            name: when(cond, col("count")).otherwise(0)
            for name, cond in conditions.items()
        }
    )
    window = Window.partitionBy(group_cols)
    ranked = delays.withColumns(
        {
            "days": when(delay >= 0, delay),
            "values_so_far": F.sum("shipped").over(window.orderBy("delay")),
            "values_in_all": F.sum("shipped").over(window),
        }
    )
    return ranked.groupBy(group_cols).agg(
        *[F.sum(name).alias(name) for name in conditions],
        try_divide(F.sum(col("days") * col("shipped")), F.sum("shipped")).alias(
            "avg_days"
        ),
        quantile("days", 0.5).alias("median_days"),
        quantile("days", 0.9).alias("p90_days"),
        F.max("days").alias("max_days"),
    )


def order_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order values by year and market segment."""
    return summarize_order_values(
        read_table(spark, data_dir, "order_history"), "segment"
    )


def shipping_delay_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from order to shipment by region and month."""
    return summarize_shipping_delays(
        read_table(spark, data_dir, "order_history"), "region"
    )
