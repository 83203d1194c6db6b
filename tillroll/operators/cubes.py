"""Cube subtotals over every subset of dimensions, with exact distinct counts.

``ROLLED_UP`` is a bitmask of the dimensions that a subtotal aggregates over, with the first
dimension as the most significant bit, like SQL's ``grouping_id``. Rolled-up dimensions are null.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    col,
    explode,
    first,
    isnotnull,
    lit,
    when,
)

from tillroll.session import MAX_SHUFFLE_PARTITIONS

ROLLED_UP = "rolled_up"

# Rows a task has to deduplicate in the worst case, where every row expands along every dimension.
MEMBERS_PER_TASK = 4_000_000


def expand_grouping_sets(cells: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Replicate each row once per subset of ``dims``."""
    full_mask = lit(sum(_bits(dims).values()))
    return _expand_along_axes(cells.withColumn(ROLLED_UP, lit(0)), dims, full_mask)


def cube_distinct_counts(df: DataFrame, dims: Sequence[str], key: str) -> DataFrame:
    """Return the exact ``count`` of distinct non-null keys for each subtotal that has any.

    Spark's built-in cube would shuffle each key once per grouping set. However, a key can only be
    double-counted along dimensions that vary across its rows, and most keys have few or none. Each
    key is therefore expanded and deduplicated along those dimensions only; counts are additive
    along the rest. One task handles all distinct cells of a key, bounded by the size of the cube.

    ``df`` is counted first to bound the partition size. By default Spark sizes partitions by their
    compressed input, which is a poor estimate of their size after expansion.
    """
    required = math.ceil(df.count() * 2 ** len(dims) / MEMBERS_PER_TASK)
    num_partitions = min(
        max(required, df.sparkSession.sparkContext.defaultParallelism),
        MAX_SHUFFLE_PARTITIONS,
    )
    key_window = Window.partitionBy(key)
    varying_bits = [
        when(col(dim).eqNullSafe(first(dim).over(key_window)), 0).otherwise(bit)
        for dim, bit in _bits(dims).items()
    ]
    cells = (
        df.filter(isnotnull(key))
        .select(key, *dims)
        .distinct()
        .repartition(num_partitions, key)
        .withColumns({"varying": sum(varying_bits), ROLLED_UP: lit(0)})
        .withColumn("varying", bit_or("varying").over(key_window))
    )
    distinct_keys = _expand_along_axes(cells, dims, col("varying")).distinct()
    counts = distinct_keys.groupBy("varying", ROLLED_UP, *dims).count()
    subtotals = _expand_along_axes(counts, dims, bitwise_not("varying"))
    return subtotals.groupBy(ROLLED_UP, *dims).agg(F.sum("count").alias("count"))


def _bits(dims: Sequence[str]) -> dict[str, int]:
    return {dim: 1 << index for index, dim in enumerate(reversed(dims))}


def _expand_along_axes(df: DataFrame, dims: Sequence[str], mask: Column) -> DataFrame:
    """Replicate each row once per subset of the dimensions whose bits are set in ``mask``."""
    subset = col("_subset")
    masked_dims = {
        dim: when(subset.bitwiseAND(bit) == 0, col(dim))
        for dim, bit in _bits(dims).items()
    }
    return (
        df.withColumn("_subset", explode(lit(list(range(2 ** len(dims))))))
        .filter(subset.bitwiseAND(mask) == subset)
        .withColumns(masked_dims | {ROLLED_UP: col(ROLLED_UP) + subset})
        .drop("_subset")
    )
