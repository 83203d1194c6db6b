"""Sum and ratio helpers for counts and for monetary amounts stored as doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, rint, try_divide, when

from tillroll.functions.columns import ColumnOrName, column


def known(amount: ColumnOrName) -> Column:
    """Replace NaN in ``amount`` with null so that aggregates skip it."""
    return nanvl(column(amount), lit(None))


def cents(amount: ColumnOrName) -> Column:
    """Convert ``amount`` to whole cents, for ranking and comparing totals."""
    return rint(F.round(column(amount), 2) * 100)


def total(amount: ColumnOrName) -> Column:
    """Sum ``amount``, returning 0 for empty or all-null input.

    Floating-point sums vary in their last digits with row order, so whole cents and sub-cent
    remainders are summed separately. The sum of whole cents is exact (up to 2**53 cents), which
    makes totals of cent-precision amounts deterministic without losing sub-cent precision.
    """
    amount = column(amount)
    whole_cents = rint(amount * 100)
    remainder = nanvl(amount - whole_cents / 100, lit(0.0))
    return coalesce(F.sum(whole_cents) / 100 + F.sum(remainder), lit(0.0))


def sum_counts(counts: ColumnOrName) -> Column:
    """Sum ``counts``, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column(counts)), lit(0))


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio, or null if ``denominator`` is null or rounds to 0.00 (e.g. refunds)."""
    return when(
        cents(denominator) != 0, try_divide(column(numerator), column(denominator))
    )
