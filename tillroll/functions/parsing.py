"""Strict parsers for the dates and numbers in order files.

Spark's casts are lenient: they trim spaces and accept ``Infinity``, ``1f`` or ``2023-4-5``. These
parsers accept only the expected format and return null otherwise, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    when,
)

from tillroll.functions.columns import ColumnOrName, column

# Accepted formats: a dd/MM/yyyy date, an integer, and a decimal number or NaN.
DAY_FIRST_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
)

# Additional formats accepted when repairing dates: d/M/yyyy and yyyy-MM-dd, with optional
# surrounding spaces and an optional trailing time.
LENIENT_DAY_FIRST_PATTERN = (
    r"\A *([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})(?: [0-9:]*)? *\z"
)
LENIENT_YEAR_FIRST_PATTERN = (
    r"\A *(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T][0-9:]*)? *\z"
)

# Candidate types for schema inference; each accepts all values of the types before it.
TYPE_WIDENING_ORDER = ["int", "bigint", "double", "string"]


def parse_day_first_date(text: ColumnOrName) -> Column:
    """Parse ``text`` as dd/MM/yyyy, returning null unless it is a valid calendar date."""
    text = column(text)
    year_first = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return when(text.rlike(DAY_FIRST_DATE_PATTERN), year_first.try_cast("date"))


def parse_lenient_date(text: ColumnOrName) -> Column:
    """Parse a date in one of the lenient formats used for repairs. Two-digit years return null."""
    text = column(text)
    year_first = when(
        text.rlike(LENIENT_DAY_FIRST_PATTERN),
        regexp_replace(text, LENIENT_DAY_FIRST_PATTERN, "$3-$2-$1"),
    ).otherwise(regexp_extract(text, LENIENT_YEAR_FIRST_PATTERN, 1))
    return year_first.try_cast("date")


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer as ``data_type``, returning null on overflow."""
    text = column(text)
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal number (with an optional exponent) or ``NaN`` as a double."""
    text = column(text)
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def infer_type_rank(text: ColumnOrName) -> Column:
    """Return the ``TYPE_WIDENING_ORDER`` index of the narrowest type that fits; null if null."""
    text, int_value = column(text), parse_integer(text, "bigint")
    return (
        when(~text.rlike(DECIMAL_PATTERN), TYPE_WIDENING_ORDER.index("string"))
        .when(int_value.between(-(2**31), 2**31 - 1), TYPE_WIDENING_ORDER.index("int"))
        .when(int_value.isNotNull(), TYPE_WIDENING_ORDER.index("bigint"))
        .when(text.isNotNull(), TYPE_WIDENING_ORDER.index("double"))
    )


def type_name_for_rank(rank: Column) -> Column:
    """Map a column's maximum ``infer_type_rank`` to a type name, defaulting to string if null."""
    return coalesce(get(lit(TYPE_WIDENING_ORDER), rank), lit("string"))
