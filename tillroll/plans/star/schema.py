"""The star schema: one fact table and four dimensions.

Each dimension holds the distinct combinations of its columns, so an ID that appears with two names
has two rows, and joining on it double-counts its sales. The ``audit`` module measures this fan-out;
``versions`` and ``surrogate`` provide dimensions that avoid it.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import calendar_parts
from tillroll.sources.tables import read_table, save_tables

# Columns of each dimension (key first) and of the fact table.
DIMENSIONS = {
    "customer": ("customer_id", "customer_name", "segment"),
    "product": ("product_id", "product_name", "category", "sub_category"),
    "location": ("postal_code", "country", "region", "state", "city"),
    "time": ("order_date",),
}
FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "postal_code",
    "order_date",
    "sales",
)


def dimension(lines_df: DataFrame, dim_name: str) -> DataFrame:
    """Build the named dimension from ``DIMENSIONS``, adding date parts to the time dimension."""
    dim_df = lines_df.select(*DIMENSIONS[dim_name]).distinct()
    return (
        dim_df.withColumns(calendar_parts("order_date"))
        if dim_name == "time"
        else dim_df
    )


def build_fact_table(lines_df: DataFrame) -> DataFrame:
    """Select the keys and sales amount of every order line, keeping duplicates."""
    return lines_df.select(*FACT_COLUMNS)


class Star(NamedTuple):
    """The five star schema tables. Field names are also their view, folder and table names."""

    cust_dim: DataFrame
    product_dim: DataFrame
    loc_dim: DataFrame
    time_dim: DataFrame
    fact_trans: DataFrame

    @classmethod
    def of(cls, lines_df: DataFrame) -> "Star":
        """Lazily build the star schema from cleaned order lines."""
        return cls(
            *[dimension(lines_df, name) for name in DIMENSIONS],
            build_fact_table(lines_df),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Star":
        """Load the tables that ``save`` wrote to ``folder``."""
        return cls(*[spark.read.parquet(f"{folder}/{name}") for name in cls._fields])

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The tables, keyed by name."""
        return self._asdict()

    def save(self, folder: str) -> "Star":
        """Overwrite the five tables in ``folder`` and return the saved tables."""
        return Star(**save_tables(self.tables, folder))

    def save_dimensions(self, folder: str) -> "Star":
        """Save only the dimensions, leaving the fact table as a projection of its source."""
        dimensions = {
            name: df for name, df in self.tables.items() if name != "fact_trans"
        }
        return self._replace(**save_tables(dimensions, folder))

    def register_views(self, column_mapping: dict[str, str] | None = None) -> None:
        """Register the tables as session-scoped temporary views for ``spark.sql``.

        ``column_mapping`` renames columns so that queries can use the source table's column names.
        """
        for name, df in self.tables.items():
            df.withColumnsRenamed(column_mapping or {}).createOrReplaceTempView(name)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (customer ID, name, market segment) rows from the cleaned lines."""
    return dimension(read_table(spark, data_dir, "order_history"), "customer")


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (product ID, name, category, sub-category) rows from the cleaned lines."""
    return dimension(read_table(spark, data_dir, "order_history"), "product")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct (postal code, country, region, state, city) rows from the cleaned lines."""
    return dimension(read_table(spark, data_dir, "order_history"), "location")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct order date with its year, quarter, month, ISO week and day."""
    return dimension(read_table(spark, data_dir, "order_history"), "time")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table: order, customer, product, postal code, date and amount per line."""
    return build_fact_table(read_table(spark, data_dir, "order_history"))
