"""Calendar arithmetic, using sequential month and quarter indexes that can be subtracted."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    last_day,
    lit,
    make_date,
    month,
    quarter,
    weekofyear,
    year,
)

from tillroll.functions.columns import ColumnOrName, column


def calendar_parts(date: ColumnOrName) -> dict[str, Column]:
    """Return year, quarter, month, ISO week and day-of-month expressions, keyed by column name."""
    date = column(date)
    return {
        "year": year(date),
        "quarter": quarter(date).cast("bigint"),
        "month": month(date),
        "week": weekofyear(date),
        "day": dayofmonth(date),
    }


def month_index(date: ColumnOrName) -> Column:
    """Return the number of months from January of year 0 to the month of ``date``."""
    return year(column(date)) * 12 + month(column(date)) - 1


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    index = column(index)
    return make_date((index / 12).cast("int"), index % 12 + 1, lit(1))


def quarter_index(date: ColumnOrName) -> Column:
    """Return the number of quarters from Q1 of year 0 to the quarter of ``date``."""
    return year(column(date)) * 4 + quarter(column(date)) - 1


def quarter_end(index: ColumnOrName) -> Column:
    """Return the last day of the quarter with the given ``quarter_index``."""
    return last_day(month_start(column(index) * 3 + 2))
