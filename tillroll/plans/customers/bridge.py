"""Year-over-year sales bridge by customer movement."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, isnull, when, year

from tillroll.functions.amounts import cents, total
from tillroll.sources.tables import read_table


def sales_bridge(lines: DataFrame) -> DataFrame:
    """Aggregate customer counts and prior- and current-year sales by year and ``movement``.

    A customer is ``lost`` if they have no lines this year, ``new`` if they have none in any earlier
    year, and ``returned`` if they have none in the prior year. The rest are ``grown``, ``shrunk``
    or ``steady``, comparing sales in cents. Lines with a null customer are ``unknown``, so each
    year's rows reconcile to the total sales of both years. The first year is excluded.
    """
    dated = lines.filter("order_date IS NOT NULL").withColumn(
        "year", year("order_date")
    )
    yearly = dated.groupBy("customer_id", "year").agg(total("sales").alias("sales"))
    yearly = yearly.withColumn(
        "since", F.min("year").over(Window.partitionBy("customer_id"))
    )
    stack_expr = (
        "stack(2, year, NULL, sales, year + 1, sales, NULL) AS (year, before, now)"
    )
    year_over_year = (
        yearly.selectExpr("customer_id", "since", stack_expr)
        .groupBy("customer_id", "since", "year")
        .agg(F.max("before").alias("before"), F.max("now").alias("now"))
    )
    movement = (
        when(isnull("customer_id"), "unknown")
        .when(isnull("now"), "lost")
        .when(col("since") == col("year"), "new")
        .when(isnull("before"), "returned")
        .when(cents("now") > cents("before"), "grown")
        .when(cents("now") < cents("before"), "shrunk")
        .otherwise("steady")
    )
    bridge = year_over_year.groupBy("year", movement.alias("movement")).agg(
        count("customer_id").alias("customers"),
        total("before").alias("sales_before"),
        total("now").alias("sales_now"),
    )
    year_range = dated.agg(array(F.min("year"), F.max("year"))).scalar()
    return bridge.filter((col("year") > year_range[0]) & (col("year") <= year_range[1]))


def yearly_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down yearly sales changes by new, returned, lost, growing and shrinking customers."""
    return sales_bridge(read_table(spark, data_dir, "order_history"))
