"""JDBC table loads into a relational database, verified by row count and checksum."""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillroll.functions.columns import column, row_hash
from tillroll.operators.sketches import estimated_quantiles, for_sketching
from tillroll.sources import embedded
from tillroll.sources.tables import stage

log = logging.getLogger(__name__)

URL_SETTING = "spark.tillroll.database.url"
CONNECTIONS = 8
JDBC_BATCH_SIZE = 5_000
MAX_LOAD_ATTEMPTS = 3

# Without these, batches are sent row by row and the MySQL driver buffers entire result sets.
BULK_PROPERTIES = {
    "mysql": {"rewriteBatchedStatements": "true", "useCursorFetch": "true"},
    "postgresql": {"reWriteBatchedInserts": "true"},
}

# Column types that support range-partitioned reads, most evenly distributed first.
_PARTITION_COLUMN_TYPES = ("date", "bigint", "int")


class LoadMismatchError(RuntimeError):
    """Raised when a table read back from the database differs from what was written."""


@dataclass(frozen=True)
class Database:
    """A JDBC database with its connection properties and per-table concurrent connection limit.

    ``prepare_table`` is called with the name of each new table before any rows are inserted.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = CONNECTIONS
    prepare_table: Callable[[str], None] | None = field(default=None, repr=False)

    @property
    def options(self) -> dict[str, str]:
        """The dialect's ``BULK_PROPERTIES``, overridden by the configured JDBC properties."""
        return BULK_PROPERTIES.get(self._kind, {}) | dict(self.properties)

    def write(self, df: DataFrame, table: str) -> None:
        """Drop ``table`` if it exists and recreate it from ``df``.

        Each connection writes an equal-sized partition in one transaction, so a failed task leaves
        no partial writes. Repartitioning keeps upstream stages parallel across the cluster,
        regardless of the connection limit.
        """
        if self.prepare_table:
            df.limit(0).write.jdbc(self.url, table, "overwrite", self.options)
            self.prepare_table(table)
        writer = df.repartition(self.connections).write.options(
            batchsize=JDBC_BATCH_SIZE
        )
        writer.jdbc(
            self.url,
            table,
            "append" if self.prepare_table else "overwrite",
            self.options,
        )

    def read(
        self,
        spark: SparkSession,
        table: str,
        partition_col: str | None = None,
        split_points: Sequence = (),
    ) -> DataFrame:
        """Read ``table`` in parallel over multiple connections.

        Given a numeric or date ``partition_col``, each connection reads one range delimited by
        ``split_points``. Otherwise, rows are partitioned by the total length of their strings.
        """
        reader = spark.read.options(fetchsize=JDBC_BATCH_SIZE)
        load = partial(reader.jdbc, self.url, table, properties=self.options)
        predicates = (
            self._ranges(partition_col, split_points)
            if split_points
            else self._length_classes(load().dtypes)
        )
        return load(predicates=predicates or None)

    def column_types(self, spark: SparkSession, table: str) -> dict[str, str]:
        """Return the Spark type of each column of ``table``, in column order."""
        return dict(spark.read.jdbc(self.url, table, properties=self.options).dtypes)

    def publish(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return a verified copy read back from the database.

        A task that fails just after committing is retried and inserts duplicate rows. A row count
        and checksum comparison detects this, and the load is retried.
        """
        partition_col = _find_partition_column(df)
        expected = _compute_table_stats(df, partition_col, self.connections)
        cast_cols = [column(name).cast(data_type) for name, data_type in df.dtypes]
        for attempt in range(1, MAX_LOAD_ATTEMPTS + 1):
            self.write(df, table)
            loaded_df = self.read(
                df.sparkSession, table, partition_col, expected.cuts or ()
            )
            staged_df = stage(loaded_df.select(cast_cols), table)
            actual = _compute_table_stats(staged_df)
            if (actual.rows, actual.checksum) == (expected.rows, expected.checksum):
                return staged_df
            log.warning(
                "table %s differs from its source after load %d", table, attempt
            )
        raise LoadMismatchError(
            f"table {table} differs from its source: wrote {expected.rows} rows, read {actual.rows}"
        )

    def _ranges(self, partition_col: str, split_points: Sequence) -> list[str]:
        """Build range predicates from ``split_points`` so that each row matches exactly one."""
        quoted_col = self._identifier(partition_col)
        bounds = [
            f"'{point}'" if isinstance(point, date) else str(point)
            for point in sorted(set(split_points))
        ]
        inner_ranges = [
            f"{quoted_col} >= {low} AND {quoted_col} < {high}"
            for low, high in pairwise(bounds)
        ]
        return [
            f"{quoted_col} IS NULL OR {quoted_col} < {bounds[0]}",
            *inner_ranges,
            f"{quoted_col} >= {bounds[-1]}",
        ]

    def _length_classes(self, dtypes: Sequence[tuple[str, str]]) -> list[str]:
        """Build predicates that partition rows by total string length modulo the connection count.

        Returns an empty list if there are no string columns.
        """
        string_cols = [
            self._identifier(name)
            for name, data_type in dtypes
            if data_type == "string"
        ]
        length_expr = " + ".join(f"COALESCE(LENGTH({col}), 0)" for col in string_cols)
        buckets = range(self.connections) if string_cols else ()
        return [
            f"MOD({length_expr}, {self.connections}) = {bucket}" for bucket in buckets
        ]

    @property
    def _kind(self) -> str:
        return self.url.removeprefix("jdbc:").partition(":")[0]

    def _identifier(self, name: str) -> str:
        quote_char = "`" if self._kind in ("mysql", "mariadb") else '"'
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char


@contextmanager
def open_database(
    spark: SparkSession,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    connections: int = CONNECTIONS,
) -> Iterator[Database]:
    """Yield the database at ``url``, falling back to the session's ``URL_SETTING``.

    If neither is set, a local session uses a temporary embedded Derby database.
    """
    url = url or spark.conf.get(URL_SETTING, None)
    if url:
        yield Database(url, properties or {}, connections)
    elif embedded.is_reachable(spark):
        with embedded.throwaway_database(spark) as url:
            prepare_table = partial(embedded.lock_as_a_whole, spark, url)
            yield Database(
                url, connections=embedded.CONNECTIONS, prepare_table=prepare_table
            )
    else:
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )


def _find_partition_column(df: DataFrame) -> str | None:
    candidates = (
        name
        for preferred_type in _PARTITION_COLUMN_TYPES
        for name, data_type in df.dtypes
        if data_type == preferred_type
    )
    return next(candidates, None)


def _compute_table_stats(
    df: DataFrame, partition_col: str | None = None, num_partitions: int = 1
) -> Row:
    """Compute the row count (``rows``), ``checksum`` and partition split points (``cuts``).

    The checksum is order-independent but sensitive to duplicates. The split points are approximate
    quantiles of ``partition_col`` that give ``num_partitions`` similarly sized ranges. Equal-width
    ranges would be prone to skew: one mistyped year could put all other rows in a single partition.
    """
    value = column(partition_col) if partition_col else lit(None)
    hashed_df = df.select(row_hash(*df.columns).alias("hash"), value.alias("value"))
    probabilities = [i / num_partitions for i in range(1, num_partitions)]
    split_points = (
        estimated_quantiles("value", probabilities)
        if partition_col and probabilities
        else lit(None)
    )
    checksum = F.sum(F.col("hash").cast("decimal(38,0)"))
    agg_exprs = (
        count("*").alias("rows"),
        checksum.alias("checksum"),
        split_points.alias("cuts"),
    )
    return for_sketching(hashed_df).agg(*agg_exprs).first()
