"""Data cleaning: deduplication, date parsing, imputation and outlier detection."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, count, lit, raise_error, when

from tillroll.functions.amounts import known
from tillroll.functions.columns import ColumnOrName, column, text_digest
from tillroll.functions.parsing import parse_day_first_date
from tillroll.operators.quantiles import count_values, exact_quantiles

# Tukey's rule: an outlier lies over 1.5 interquartile ranges outside the quartiles.
QUARTILES = [0.25, 0.75]
FENCE_FACTOR = 1.5

Number = TypeVar("Number", float, Column)


def deduplicate_with_counts(
    df: DataFrame, keep_cols: Sequence[str] | None = None, counter: str = "copies"
) -> DataFrame:
    """Deduplicate rows and store each row's occurrence count in the ``counter`` column.

    Null equals null, NaN equals NaN and 0.0 equals -0.0. Duplicates are aggregated before the
    shuffle, so each task shuffles a repeated row only once.

    If ``keep_cols`` is given, the other columns are dropped from the output. They remain part of
    the deduplication key, but string columns are hashed into one digest, which removes most of the
    shuffle volume. An existing column named ``counter`` gets the suffix ``_given``.
    """
    df = df.withColumnRenamed(counter, f"{counter}_given")
    keep_cols = df.columns if keep_cols is None else keep_cols
    digest_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in keep_cols
    ]
    dedup_keys = [column(name) for name in df.columns if name not in digest_cols]
    if digest_cols:
        dedup_keys.append(text_digest(*digest_cols))
    counts = df.groupBy(dedup_keys).agg(count("*").alias(counter))
    return counts.select(*map(column, keep_cols), counter)


def unique_rows(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns and return only ``keep_cols``."""
    return deduplicate_with_counts(df, keep_cols, "_copies").drop("_copies")


def count_deduplicated_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Apply ``count_values`` after deduplication, so ``count`` excludes duplicate rows."""
    return count_values(unique_rows(df, cols), cols)


def parse_dates(df: DataFrame, cols: Sequence[str], strict: bool = False) -> DataFrame:
    """Parse dd/MM/yyyy string columns as dates, leaving date columns unchanged.

    Unparseable values become null, or fail the job if ``strict`` is set. Nulls never raise.
    """
    dtypes = dict(df.dtypes)
    parsed_cols = {}
    for name in cols:
        if dtypes[name] == "date":
            continue
        raw = column(name)
        parsed = parse_day_first_date(name)
        if strict:
            parse_error = raise_error(concat(lit(f"unreadable date in {name}: "), raw))
            parsed = when(raw.isNotNull(), coalesce(parsed, parse_error))
        parsed_cols[name] = parsed
    return df.withColumns(parsed_cols)


def median(df: DataFrame, col_name: str, weight: str | None = None) -> float | None:
    """Return the exact median of a column, without interpolation."""
    return exact_quantiles(df, {col_name: [0.5]}, weight=weight)[col_name][0]


def fill_missing(df: DataFrame, col_name: str, value: float | None) -> DataFrame:
    """Replace nulls in a column with ``value``, cast to the column's type."""
    replacement = lit(value).cast(df.schema[col_name].dataType)
    return df.withColumn(col_name, coalesce(column(col_name), replacement))


def iqr_fences(
    q1: Number, q3: Number, factor: float = FENCE_FACTOR
) -> tuple[Number, Number]:
    """Return the lower and upper Tukey fences for quartiles given as numbers or columns."""
    margin = (q3 - q1) * factor
    return q1 - margin, q3 + margin


def outlier_side(value: ColumnOrName, lower: Column, upper: Column) -> Column:
    """Return ``low`` or ``high`` for a value strictly outside the fences, otherwise null."""
    value = known(value)
    return when(value < lower, "low").when(value > upper, "high")


@dataclass(frozen=True)
class Fences:
    """Tukey fences for outlier detection. The quartiles are None if there were no values."""

    q1: float | None
    q3: float | None
    factor: float = FENCE_FACTOR

    @classmethod
    def of(cls, df: DataFrame, col_name: str, weight: str | None = None) -> "Fences":
        """Build fences from the exact quartiles of a column."""
        return cls(*exact_quantiles(df, {col_name: QUARTILES}, weight=weight)[col_name])

    @property
    def limits(self) -> tuple[float | None, float | None]:
        """The lower and upper fences."""
        return (
            (None, None)
            if self.q1 is None
            else iqr_fences(self.q1, self.q3, self.factor)
        )

    def keeps(self, value: ColumnOrName) -> Column:
        """Check whether a value is within the fences, inclusive. Never true for null or NaN."""
        return known(value).between(*map(_double_literal, self.limits))

    def side(self, value: ColumnOrName) -> Column:
        """Return ``low`` or ``high`` for an outlier, otherwise null."""
        return outlier_side(value, *map(_double_literal, self.limits))

    def columns(self) -> list[Column]:
        """Return the quartiles and fences as literal columns for reporting."""
        names = "q1", "q3", "lower_fence", "upper_fence"
        values = self.q1, self.q3, *self.limits
        return [
            _double_literal(value).alias(name) for name, value in zip(names, values)
        ]


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")
