"""A star schema with surrogate keys, where each fact row joins to exactly one row per dimension.

Keys are hashes of the dimension rows, so they can be added to the fact table without a shuffle.
Hash collisions are expected across billions of rows, so the low bits of each key hold a sequence
number that distinguishes colliding rows.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, shiftleft

from tillroll.functions.columns import row_hash
from tillroll.operators.joins import Lookup, find_hot_keys
from tillroll.plans.star.schema import DIMENSIONS, dimension
from tillroll.scratch import new_scratch_folder
from tillroll.session import run_concurrently
from tillroll.sources.schemas import ORDER_COLUMNS
from tillroll.sources.tables import read_table, save_table

SURROGATE_KEYS = {
    "customer": "customer_key",
    "product": "product_key",
    "location": "location_key",
}
LINE_COLUMNS = ("row_id", "order_id", "order_date", "ship_date", "sales")
COLLISION_BITS = 8


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact row matches zero or multiple rows in a dimension."""


def save_star_with_surrogate_keys(
    lines: DataFrame, folder: str, collision_bits: int = COLLISION_BITS
) -> dict[str, DataFrame]:
    """Save and validate the ``customer``, ``product``, ``location`` and ``fact`` tables."""
    spark = lines.sparkSession
    save_actions = {
        name: partial(_save_dimension, lines, name, folder, collision_bits)
        for name in SURROGATE_KEYS
    }
    tables, fact_df = {}, lines
    for name, (dim_df, collision_lookup) in run_concurrently(
        spark, save_actions
    ).items():
        tables[name], key = dim_df, _hash(name, collision_bits)
        if collision_lookup.measured["rows"]:
            fact_df = collision_lookup.join(fact_df, "left")
            key = coalesce(SURROGATE_KEYS[name], key)
        fact_df = fact_df.withColumn(SURROGATE_KEYS[name], key)
    tables["fact"] = save_table(
        fact_df.select(*LINE_COLUMNS, *SURROGATE_KEYS.values()), f"{folder}/fact"
    )
    checks = {
        name: partial(check_key, tables["fact"], tables[name], SURROGATE_KEYS[name])
        for name in SURROGATE_KEYS
    }
    run_concurrently(spark, checks)
    return tables


def check_key(fact: DataFrame, keyed_dimension: DataFrame, key: str) -> None:
    """Raise an error unless every ``key`` value in either table has exactly one dimension row."""
    keys_df = fact.select(key, lit(0).alias("found")).union(
        keyed_dimension.select(key, lit(1))
    )
    invalid_count = (
        keys_df.groupBy(key)
        .agg(F.sum("found").alias("found"))
        .filter("found != 1")
        .count()
    )
    if invalid_count:
        raise ReferentialIntegrityError(
            f"{invalid_count} values of {key} don't have exactly one dimension row"
        )


def denormalize(tables: dict[str, DataFrame]) -> DataFrame:
    """Join the fact table to its dimensions to rebuild the order lines, with surrogate keys."""
    lines_df = tables["fact"]
    lookup_builders = {
        name: partial(Lookup, tables[name], [key])
        for name, key in SURROGATE_KEYS.items()
    }
    lookups = list(run_concurrently(lines_df.sparkSession, lookup_builders).values())
    for lookup, hot_keys in zip(lookups, find_hot_keys(lines_df, lookups)):
        lines_df = lookup.join(lines_df, hot_keys=hot_keys)
    return lines_df.select(*ORDER_COLUMNS, *SURROGATE_KEYS.values())


def _hash(name: str, collision_bits: int) -> Column:
    return shiftleft(row_hash(*DIMENSIONS[name]), collision_bits)


def _save_dimension(
    lines: DataFrame, name: str, folder: str, collision_bits: int
) -> tuple[DataFrame, Lookup]:
    """Save a dimension and return it with a lookup of the few rows rekeyed by hash collisions."""
    base_hash = _hash(name, collision_bits)
    rank = row_number().over(Window.partitionBy(base_hash).orderBy(*DIMENSIONS[name]))
    keyed_df = dimension(lines, name).withColumn(
        SURROGATE_KEYS[name], base_hash + (rank - 1)
    )
    saved_df = save_table(keyed_df, f"{folder}/{name}")
    collisions_df = saved_df.filter(col(SURROGATE_KEYS[name]) != base_hash)
    return saved_df, Lookup(collisions_df, DIMENSIONS[name], rows=count("*"))


def surrogate_key_star(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Save the star schema with surrogate keys and return the denormalized order lines."""
    folder = folder or new_scratch_folder(spark, "keyed-star")
    lines_df = read_table(spark, data_dir, "order_history")
    return denormalize(save_star_with_surrogate_keys(lines_df, folder))
