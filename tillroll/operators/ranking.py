"""Ranks and running totals that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tillroll.functions.columns import ColumnOrName
from tillroll.scratch import materialize


def top_n_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For ``n`` up to 1,000 Spark also applies the limit before the shuffle, so each input partition
    shuffles at most ``n`` rows per group, regardless of group size.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= n)


def first_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(rows, by, order, 1, "_position").drop("_position")


def add_running_totals(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    weights: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total ``<name>_so_far`` and a total ``<name>_in_all`` per weight.

    ``order`` must be unique within each group, and weights must not be null. Rows are range
    partitioned evenly, and the running totals within each partition are offset by the totals of the
    preceding partitions. Range boundaries come from sampling, so a checkpoint keeps them stable.
    """
    ranged = materialize(
        rows.repartitionByRange(*by, *order).withColumns(
            {"_slice": spark_partition_id(), "_group": struct(lit(0), *by)}
        )
    )
    partition_totals = ranged.groupBy("_group", "_slice").agg(
        *[F.sum(weight).alias(name) for name, weight in weights.items()]
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partition_totals.select(
        "_group",
        "_slice",
        *[
            F.sum(name).over(preceding_window).alias(f"{name}_so_far")
            for name in weights
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_in_all") for name in weights],
    )
    partition_window = Window.partitionBy("_group", "_slice").orderBy(*order)
    cumsum_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        f"{name}_so_far": coalesce(f"{name}_so_far", lit(0))
        + F.sum(weight).over(cumsum_window)
        for name, weight in weights.items()
    }
    return (
        ranged.join(offsets, ["_group", "_slice"])
        .withColumns(totals)
        .drop("_group", "_slice")
    )
