"""Exact quantiles in bounded memory.

Spark's exact ``percentile`` functions, and ``approxQuantile`` with zero relative error, collect all
values of a group on one node. These operators use value counts instead.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    log2,
    rint,
    signum,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tillroll.functions.amounts import known
from tillroll.functions.columns import ColumnOrName, column
from tillroll.operators.ranking import add_running_totals
from tillroll.scratch import materialize

# The first pass uses this many bins per power of two, under 70,000 across all doubles. Each later
# pass splits a bin into equal-width sub-bins, narrowing it to one value in at most four passes.
BINS_PER_DOUBLING = 16
PARTS_PER_BIN = 16_384


class _Bin(NamedTuple):
    """A histogram bin containing ``size`` values of a column, from ``low`` to ``high``."""

    name: str
    low: float = -math.inf
    high: float = math.inf
    size: int = 0


def exact_quantiles(
    df: DataFrame,
    probs_by_col: Mapping[str, Sequence[float]],
    interpolate: bool = False,
    weight: str | None = None,
) -> dict[str, list[float | None]]:
    """Return the requested quantiles per column, ignoring null and NaN; None if it has no values.

    The p-quantile of n values is the value at ascending position ceil(p * n). With ``interpolate``,
    it is linearly interpolated at position 1 + p * (n - 1) instead.

    Each pass over ``df`` builds a histogram, and the next pass refines only the bins that contain a
    target position. Prices and codes take two passes, and only bin counts are shuffled. ``df``
    should be a stored table, or the output of ``count_values`` with the count as ``weight`` (the
    number of values each row represents).
    """
    non_numeric = [
        name
        for name in probs_by_col
        if not isinstance(df.schema[name].dataType, NumericType)
    ]
    if non_numeric:
        raise ValueError(
            f"only numbers have quantiles, not the columns {', '.join(non_numeric)}"
        )
    histograms = _build_histograms(df, [_Bin(name) for name in probs_by_col], weight)
    positions = {}
    for name, probs in probs_by_col.items():
        n = sum(bin_.size for bin_ in histograms[_Bin(name)])
        positions[name] = [_position(p, n, interpolate) for p in probs] if n else []

    searches = {
        (name, rank): _find_bin_for_rank(histograms[_Bin(name)], rank)
        for name in probs_by_col
        for position in positions[name]
        for rank in (math.floor(position), math.ceil(position))
    }
    while unresolved_bins := {
        bin_ for bin_, _ in searches.values() if bin_.low < bin_.high
    }:
        histograms = _build_histograms(df, sorted(unresolved_bins), weight)
        for target, (bin_, rank) in searches.items():
            if bin_ in unresolved_bins:
                searches[target] = _find_bin_for_rank(histograms[bin_], rank)

    def get_value_at(name: str, position: Fraction) -> float:
        lower = searches[name, math.floor(position)][0].low
        upper = searches[name, math.ceil(position)][0].low
        return (
            lower if lower == upper else lower + (upper - lower) * float(position % 1)
        )

    return {
        name: [get_value_at(name, position) for position in positions[name]]
        or [None] * len(probs)
        for name, probs in probs_by_col.items()
    }


def count_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each value in ``cols``, with one column set per row, the rest null.

    The result is materialized and can replace ``df`` when repeated scans are too expensive. For
    prices and codes it stays small regardless of the input row count.
    """
    return materialize(df.groupingSets([[name] for name in cols], *cols).count())


def value_distribution(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with ``values``, ``values_so_far`` and ``values_in_all``.

    These are the count, cumulative count and group total, excluding null and NaN. Aggregating the
    result with ``quantile`` gives exact quantiles for any number of groups of any size.
    """
    grouped = df.filter(known(value_col).isNotNull()).groupBy(*by, value_col)
    counts = grouped.agg(count("*").alias("values"))
    return add_running_totals(counts, [value_col], {"values": col("values")}, by)


def quantile(value: ColumnOrName, probability: float) -> Column:
    """Aggregate cumulative counts to the value at ascending position ceil(probability * n)."""
    numerator, denominator = _to_fraction(probability).as_integer_ratio()
    reaches_rank = (
        col("values_so_far") * denominator >= col("values_in_all") * numerator
    )
    return F.min(when(reaches_rank, column(value)))


def get_values_at_ranks(
    distribution: DataFrame, value_col: str, ranks: Sequence[int]
) -> list[float]:
    """Return the values at the given 1-based ascending ranks of an ungrouped distribution."""
    min_rank = col("values_so_far") - col("values") + 1
    max_rank = col("values_so_far")
    exploded = distribution.withColumn("position", explode(lit(list(ranks))))
    matches = exploded.filter(col("position").between(min_rank, max_rank)).select(
        "position", value_col
    )
    values_by_rank = dict(matches.collect())
    return [values_by_rank[rank] for rank in ranks]


def _to_fraction(probability: float) -> Fraction:
    """Convert a probability to a fraction, removing floating-point error (0.9 becomes 9/10)."""
    if not 0 <= probability <= 1:
        raise ValueError(f"{probability} is not a probability")
    return Fraction(probability).limit_denominator(1_000_000)


def _position(probability: float, n: int, interpolate: bool) -> Fraction:
    p = _to_fraction(probability)
    return 1 + p * (n - 1) if interpolate else Fraction(max(1, math.ceil(p * n)))


def _find_bin_for_rank(histogram: Sequence[_Bin], rank: int) -> tuple[_Bin, int]:
    """Return the bin containing the value at ``rank``, and that value's rank within the bin."""
    for bin_ in histogram:
        if rank <= bin_.size:
            return bin_, rank
        rank -= bin_.size
    raise RuntimeError("the input changed between two passes")


def _build_histograms(
    df: DataFrame, spans: Sequence[_Bin], weight: str | None
) -> dict[_Bin, list[_Bin]]:
    """Split each of ``spans`` into its non-empty bins, sorted ascending, in a single pass."""
    bin_exprs = [_assign_bin(index, span) for index, span in enumerate(spans)]
    row_weight = (column(weight) if weight else lit(1)).alias("values")
    binned = df.select(inline(array(*bin_exprs)), row_weight).filter(
        "value IS NOT NULL"
    )
    counts = binned.groupBy("span", "bin").agg(
        F.min("value"), F.max("value"), F.sum("values")
    )
    histograms: dict[_Bin, list[_Bin]] = {span: [] for span in spans}
    for index, _, low, high, size in counts.collect():
        histograms[spans[index]].append(_Bin(spans[index].name, low, high, size))
    return {span: sorted(bins) for span, bins in histograms.items()}


def _assign_bin(span_index: int, span: _Bin) -> Column:
    """Return a row's value and its bin within ``span``, or null if the value is out of range."""
    value = column(span.name).cast("double")
    if math.isinf(span.low):
        # The offset keeps the log of the smallest doubles positive, so signs never share a bin.
        bin_index = signum(value) * (log2(F.abs(value)) + 1_100) * BINS_PER_DOUBLING
    else:
        bin_index = (value - span.low) / (span.high - span.low) * PARTS_PER_BIN
    fields = (
        lit(span_index).alias("span"),
        rint(bin_index).alias("bin"),
        value.alias("value"),
    )
    return when(value.between(span.low, span.high), struct(*fields))
