"""Sales rollups and cubes, counting every line once under its own attributes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, grouping_id, when, year

from tillroll.functions.amounts import share, sum_counts, total
from tillroll.operators.cubes import (
    ROLLED_UP,
    cube_distinct_counts,
    expand_grouping_sets,
)
from tillroll.sources.tables import read_table

LOCATION_LEVELS = ("country", "region", "state", "city")
CUBE_AXES = ("year", "category", "segment", "region")


def roll_up_locations(lines: DataFrame) -> DataFrame:
    """Roll up sales from city (``depth`` 4) to grand total (0), with each row's share of its parent."""
    cities = _aggregate_base_cells(lines, LOCATION_LEVELS)
    locations = cities.rollup(*LOCATION_LEVELS).agg(
        (len(LOCATION_LEVELS) - bit_count(grouping_id())).alias("depth"),
        F.sum("lines").alias("lines"),
        total("sales").alias("total_sales"),
    )
    depth = col("depth")
    parent_keys = [
        when(depth > level, col(name)) for level, name in enumerate(LOCATION_LEVELS, 1)
    ]
    sibling_window = Window.partitionBy(depth, *parent_keys)
    locations = locations.withColumn(
        "parent_sales", F.sum("total_sales").over(sibling_window)
    )
    parent_share = when(depth > 0, share("total_sales", "parent_sales")).alias(
        "share_of_parent"
    )
    return locations.select(
        depth, *LOCATION_LEVELS, "lines", "total_sales", parent_share
    )


def cube(lines: DataFrame) -> DataFrame:
    """Aggregate lines, sales and exact distinct orders and customers over ``CUBE_AXES``.

    Covers all 16 grouping sets. ``rolled_up`` is a bitmask of the rolled-up dimensions, with the
    first dimension as the most significant bit.
    """
    lines = lines.withColumn("year", year("order_date"))
    measures = expand_grouping_sets(_aggregate_base_cells(lines, CUBE_AXES), CUBE_AXES)
    for count_col, key in ("orders", "order_id"), ("customers", "customer_id"):
        counts = cube_distinct_counts(lines, CUBE_AXES, key).withColumnRenamed(
            "count", count_col
        )
        measures = measures.unionByName(counts, allowMissingColumns=True)
    return measures.groupBy(ROLLED_UP, *CUBE_AXES).agg(
        F.sum("lines").alias("lines"),
        sum_counts("orders").alias("orders"),
        sum_counts("customers").alias("customers"),
        total("sales").alias("total_sales"),
    )


def _aggregate_base_cells(lines: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """Pre-aggregate at the finest grain so that subtotals never expand the individual lines."""
    return lines.groupBy(*dimensions).agg(
        count("*").alias("lines"), total("sales").alias("sales")
    )


def location_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales from city to state, region, country and total, with shares of the parent."""
    return roll_up_locations(read_table(spark, data_dir, "order_history"))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of sales, orders and customers by year, category, market segment and region."""
    return cube(read_table(spark, data_dir, "order_history"))
