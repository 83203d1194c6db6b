"""Null-safe joins that handle skewed keys."""

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, IntegralType, StringType

from tillroll.functions.amounts import sum_counts
from tillroll.functions.columns import all_of, column, quote_identifier
from tillroll.operators.bloom import BloomFilter
from tillroll.operators.sketches import for_sketching, frequent_values
from tillroll.scratch import materialize
from tillroll.session import get_shuffle_partitions

MAX_HOT_KEYS = 1_000

_SALT = "_salt"


def null_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on same-named columns using null-safe equality."""
    aliases = {name: f"_other_{name}" for name in on}
    condition = all_of(
        column(name).eqNullSafe(column(alias)) for name, alias in aliases.items()
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class Lookup:
    """A lookup table with one or a few rows per key, for joining to large, possibly skewed inputs.

    The table is materialized once and its size is estimated. If it fits within Spark's broadcast
    threshold, it is broadcast and the other side is not shuffled. Otherwise both sides are shuffled
    and hot keys are salted to spread their rows across all partitions.

    ``metrics`` are extra aggregates computed along with the size; ``measured`` holds the results.
    """

    def __init__(self, table: DataFrame, on: Sequence[str], **metrics: Column) -> None:
        self.table = materialize(table)
        self.on = list(on)
        metrics["bytes"] = sum_counts(_estimate_row_bytes(table))
        self.measured = self.table.agg(
            *[m.alias(name) for name, m in metrics.items()]
        ).first()

    def join(
        self, rows: DataFrame, how: str = "inner", hot_keys: list[int] | None = None
    ) -> DataFrame:
        """Join ``rows`` to the table with an inner, left, left_semi or left_anti join.

        If the table is not broadcast and ``hot_keys`` is omitted, ``rows`` is scanned an extra time
        to detect them.
        """
        if self.is_small():
            return null_safe_join(rows, broadcast(self.table), self.on, how)
        table = self.table.hint("merge")
        if hot_keys is None:
            (hot_keys,) = find_hot_keys(rows, [self])
        if not hot_keys:
            return null_safe_join(rows, table, self.on, how)
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        num_salts = when(self.key_hash().isin(hot_keys), num_partitions).otherwise(1)
        salted = rows.withColumn(_SALT, pmod(_row_salt(rows), num_salts).cast("int"))
        replicated = table.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
        return null_safe_join(salted, replicated, [*self.on, _SALT], how).drop(_SALT)

    def matched(self, rows: DataFrame) -> DataFrame:
        """Semi join ``rows`` when few are expected to match, shuffling only possible matches."""
        if self._can_filter(rows):
            rows, _ = self._filter.split(rows)
        return self.join(rows, "left_semi")

    def unmatched(self, rows: DataFrame) -> DataFrame:
        """Anti join ``rows`` when few match. Definite non-matches are rescanned, not shuffled."""
        if not self._can_filter(rows):
            return self.join(rows, "left_anti")
        candidates, non_matches = self._filter.split(rows)
        return non_matches.union(self.join(candidates, "left_anti"))

    def is_small(self) -> bool:
        """Return whether the table fits within the session's broadcast threshold."""
        return self.measured["bytes"] <= _broadcast_threshold(self.table.sparkSession)

    def key_hash(self) -> Column:
        """Hash the join key. Hashes are type-dependent, so both sides use the table's key types."""
        schema = self.table.schema
        return xxhash64(
            *[column(name).try_cast(schema[name].dataType) for name in self.on]
        )

    @cached_property
    def _filter(self) -> BloomFilter:
        return BloomFilter(self.table, self.key_hash(), self.table.count())

    def _can_filter(self, rows: DataFrame) -> bool:
        """Check that a Bloom filter saves a shuffle, can be broadcast and hashes consistently."""
        table_types = dict(self.table.dtypes)
        row_types = dict(rows.dtypes)
        compatible = all(
            table_types[key] == row_types.get(key) and "collate" not in table_types[key]
            for key in self.on
        )
        return (
            compatible
            and not self.is_small()
            and _broadcast_threshold(rows.sparkSession) > 0
        )


def find_hot_keys(rows: DataFrame, lookups: Sequence[Lookup]) -> list[list[int]]:
    """Return, per lookup, the hashes of keys with more ``rows`` than an average shuffle partition.

    All lookups share a single pass. Broadcast lookups are skipped.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hot_keys = {}
    if large_lookups := [lookup for lookup in lookups if not lookup.is_small()]:
        sketches = [
            frequent_values(lookup.key_hash(), min(num_partitions, MAX_HOT_KEYS))
            for lookup in large_lookups
        ]
        row_count, *top_keys = for_sketching(rows).agg(F.count("*"), *sketches).first()
        for lookup, candidates in zip(large_lookups, top_keys):
            hot_keys[lookup] = [
                item for item, count in candidates if count * num_partitions > row_count
            ]
    return [hot_keys.get(lookup, []) for lookup in lookups]


def find_existing_keys(existing: DataFrame, lookup: Lookup) -> DataFrame:
    """Return the distinct keys of ``lookup`` that occur in the much larger ``existing`` table."""
    return lookup.matched(existing.select(lookup.on)).distinct()


def filter_new_rows(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows whose key is not in the much larger ``existing`` table.

    A plain anti join would shuffle every existing key, even for a small incoming batch.
    """
    incoming_keys = Lookup(incoming.select(*key).distinct(), key)
    return Lookup(find_existing_keys(existing, incoming_keys), key).unmatched(incoming)


def _row_salt(rows: DataFrame) -> Column:
    """Return a salt that varies across rows with the same key, even within a partition.

    It is derived from the partition ID and the integer columns, which are cheap to read. Unlike
    random numbers and floating-point sums, these are deterministic across task retries.
    """
    int_cols = [
        column(field.name)
        for field in rows.schema
        if isinstance(field.dataType, IntegralType)
    ]
    return F.hash(lit(0), *int_cols).cast("long") + spark_partition_id()


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's size in bytes in a broadcast hash table."""
    size_exprs = [f"{16 + 8 * len(table.columns)}L"]
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(
                f"coalesce(octet_length({quote_identifier(field.name)}), 0)"
            )
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(octet_length(string({quote_identifier(field.name)})), 0)"
            )
    return expr(" + ".join(size_exprs))


def _broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
