"""Helpers for referencing columns, combining conditions and hashing rows."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    isnull,
    lit,
    octet_length,
    sha2,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier so that dots, spaces and hyphens are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(value: ColumnOrName) -> Column:
    """Resolve a literal column name to a Column, or return a Column unchanged."""
    return F.col(quote_identifier(value)) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with logical AND."""
    return reduce(operator.and_, conditions)


def row_hash(*values: ColumnOrName) -> Column:
    """Return a null-aware 64-bit hash of ``values``.

    Spark's built-in hash skips nulls, so ``('a', null)`` and ``(null, 'a')`` would collide.
    """
    columns = [column(value) for value in values]
    return xxhash64(*columns, *[isnull(col) for col in columns])


def text_digest(*texts: ColumnOrName) -> Column:
    """Return a 32-byte SHA-256 digest of ``texts``, for use as a collision-resistant key.

    Lengths are hashed too, so null positions and value boundaries affect the digest.
    """
    columns = [column(text) for text in texts]
    lengths = [coalesce(octet_length(col), lit(-1)).cast("string") for col in columns]
    return unhex(sha2(concat_ws(",", *lengths, *columns), 256))


def deterministic_uniform(*values: ColumnOrName) -> Column:
    """Hash ``values`` to a pseudorandom number in the open interval (0, 1).

    Unlike ``rand``, the result is stable across task retries and repartitioning.
    """
    return (shiftrightunsigned(row_hash(*values), 12) + 0.5) / float(1 << 52)
