"""A persisted bitmap index of integer IDs for membership checks without a full scan.

Each row is a bitmap for a block of 64 consecutive IDs. Rows are sorted by block, so lookups can use
Parquet min/max statistics to skip irrelevant ranges.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    isnotnull,
    lit,
    pmod,
    shiftright,
)

from tillroll.operators.joins import Lookup
from tillroll.sources.tables import save_once

# Maximum number of ranges scanned per lookup; IDs are bucketed in spans of about a million.
MAX_RANGES = 64
_BLOCKS_PER_RANGE_BITS = 14


def save_ids(df: DataFrame, id_col: str, path: str) -> DataFrame:
    """Return the index at ``path``, building it from ``id_col`` unless it already exists."""
    blocks = df.filter(isnotnull(id_col)).groupBy(_block(id_col))
    return save_once(
        blocks.agg(bit_or(_bit_mask(id_col)).alias("_bits")).orderBy("_block"), path
    )


def exclude_known_ids(df: DataFrame, id_col: str, index_df: DataFrame) -> DataFrame:
    """Return the rows whose ``id_col`` is not in ``index_df``. Evaluates ``df`` three times."""
    blocks = Lookup(df.select(_block(id_col)).distinct(), ["_block"])
    bucket = pmod(shiftright("_block", _BLOCKS_PER_RANGE_BITS), MAX_RANGES)
    ranges = (
        blocks.table.groupBy(bucket).agg(F.min("_block"), F.max("_block")).collect()
    )
    range_filters = [col("_block").between(low, high) for _, low, high in ranges]
    pruned_df = index_df.filter(reduce(operator.or_, range_filters, lit(False)))
    bitmaps = Lookup(blocks.join(pruned_df, "left_semi", hot_keys=[]), ["_block"])
    joined_df = bitmaps.join(df.select("*", _block(id_col)), "left")
    is_known = col("_bits").bitwiseAND(_bit_mask(id_col)) != 0
    return joined_df.filter(~is_known.eqNullSafe(True)).drop("_block", "_bits")


def _block(id_col: str) -> Column:
    return shiftright(id_col, 6).alias("_block")


def _bit_mask(id_col: str) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), pmod(id_col, 64).cast("int"))
