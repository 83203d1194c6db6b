"""Single-pass approximate aggregates in bounded memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    hll_sketch_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tillroll.functions.columns import ColumnOrName, column

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_500
# 2**14 registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# With 24 counters per top-k value, the count error is below 0.11 / k of the total count.
COUNTERS_PER_VALUE = 24

MAX_PARTIAL_SKETCHES = 8_192


def for_sketching(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to a bounded number of partitions, without a shuffle.

    Each partition produces one partial sketch per group and a single task merges them, so the
    partition count must not grow with the input.
    """
    return rows.coalesce(MAX_PARTIAL_SKETCHES)


def estimated_quantiles(value: ColumnOrName, probabilities: list[float]) -> Column:
    """Aggregate to an array of approximate quantiles, each an actual input value."""
    return percentile_approx(column(value), probabilities, QUANTILE_ACCURACY)


def hash_for_sketch(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each non-null value in ``cols`` with its 64-bit hash.

    The sketch supports few types and would skip empty strings. Hashing in a separate projection
    uses code generation, which is unavailable inside a sketch aggregate.
    """
    hashes = {
        name: when(column(name).isNotNull(), xxhash64(column(name))) for name in cols
    }
    return for_sketching(rows.withColumns(hashes))


def distinct_sketch(hashes: ColumnOrName) -> Column:
    """Aggregate a column from ``hash_for_sketch`` into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(column(hashes), DISTINCT_PRECISION)


def frequent_values(value: ColumnOrName, k: int) -> Column:
    """Aggregate to the approximate top ``k`` values, including null, as ``(item, count)`` pairs."""
    size_args = lit(k), lit(COUNTERS_PER_VALUE * k)
    return call_function("approx_top_k", column(value), *size_args)
