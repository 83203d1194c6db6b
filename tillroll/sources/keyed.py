"""A merge-on-read table of plain Parquet folders that supports upserts and deletes by key.

Every write goes to a new versioned folder: a ``full`` snapshot, a ``delta`` with only the changed
keys, or a ``merged`` compaction of all deltas since the snapshot. A folder is committed once Spark
writes its success marker, so writes are atomic even if interrupted. The cost of an update scales
with the size of the change, not of the table.

Concurrent writers are not supported. Folders are never deleted here, since readers may still be
using older versions; ``superseded`` lists those that a retention job may remove.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from tillroll.functions.columns import column
from tillroll.operators.joins import Lookup
from tillroll.operators.ranking import first_per_group
from tillroll.sources import files
from tillroll.sources.tables import create_small_dataframe

DELETED = "_deleted"
LOAD_NO = "load_no"

# Compaction only rewrites the snapshot when at least this fraction of its rows has changed.
COMPACTION_RATIO = 0.1


class KeyedTable:
    """A keyed table stored at ``path``. Key comparisons are null-safe.

    If ``schema`` is omitted, it is inferred from the latest write. The table is compacted once
    ``max_deltas`` deltas have accumulated, which keeps reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | None = None,
        max_deltas: int = 100,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.max_deltas = max_deltas
        self._schema = schema

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current_folders())

    def row_schema(self) -> StructType:
        """Return the table schema."""
        if self._schema is None:
            folders = self._current_folders()
            if not folders:
                raise FileNotFoundError(f"no table has been stored at {self.path}")
            self._schema = self.spark.read.parquet(folders[-1]).drop(DELETED).schema
        return self._schema

    def read(self) -> DataFrame:
        """Return the current rows. Later writes don't affect the returned DataFrame."""
        snapshot_df, changes_df = self._parts()
        if changes_df is None:
            return (
                snapshot_df
                if snapshot_df is not None
                else create_small_dataframe(self.spark, [], self.row_schema())
            )
        upserts_df = changes_df.filter(~col(DELETED)).drop(DELETED)
        if snapshot_df is None:
            return upserts_df
        return (
            Lookup(changes_df.select(self.key), self.key)
            .unmatched(snapshot_df)
            .unionByName(upserts_df)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Duplicate keys are allowed."""
        self._schema = df.schema
        self._write(df, "full")

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` unless it already exists."""
        if not self.exists():
            self.replace(df)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have unique keys, replacing all stored rows with those keys.

        A row whose optional ``DELETED`` column is true is a tombstone that deletes its key. The
        operation is idempotent.
        """
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, lit(False))
        self._write(df, "delta")
        if len(self._current_folders()) > self.max_deltas:
            self.compact()

    def accumulate(
        self,
        increments_df: DataFrame,
        load_no: int,
        aggregators: Mapping[str, Callable[[Column], Column]],
        counter: str | None = None,
    ) -> None:
        """Merge ``increments_df`` into the stored rows using the per-column ``aggregators``.

        Each row records its last applied load in ``LOAD_NO``, so a load replayed after a restart
        is not double-counted. Loads must arrive in ascending order. A row is deleted when its
        ``counter`` column drops to zero or below.
        """
        agg_exprs = [
            agg_func(column(name)).alias(name) for name, agg_func in aggregators.items()
        ]
        incoming = Lookup(increments_df.groupBy(self.key).agg(*agg_exprs), self.key)
        merged_df = (
            incoming.matched(self.read())
            .unionByName(incoming.table.withColumn(LOAD_NO, lit(load_no - 1)))
            .groupBy(self.key)
            .agg(*agg_exprs, F.max(LOAD_NO).alias(LOAD_NO))
        )
        pending_df = merged_df.filter(col(LOAD_NO) < load_no)
        is_deleted = column(counter) <= 0 if counter else lit(False)
        self.upsert(
            pending_df.withColumns(
                {LOAD_NO: lit(load_no).cast("bigint"), DELETED: is_deleted}
            )
        )

    def compact(self) -> None:
        """Compact the deltas into a new snapshot, or into one merged delta if few rows changed."""
        snapshot_df, changes_df = self._parts()
        if changes_df is None:
            return
        if (
            snapshot_df is not None
            and changes_df.count() < COMPACTION_RATIO * snapshot_df.count()
        ):
            self._write(changes_df, "merged")
        else:
            self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return the obsolete folders that new readers no longer use."""
        current = self._current_folders()
        older = [
            folder for folder in self._folders() if current and folder < current[-1]
        ]
        return [folder for folder in older if folder not in current]

    def _folders(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        suffixes = "-full", "-delta", "-merged"
        return [f"{self.path}/{name}" for name in names if name.endswith(suffixes)]

    def _current_folders(self) -> list[str]:
        """Return the latest committed snapshot, if any, and the committed deltas to apply to it."""
        current: list[str] = []
        for folder in reversed(self._folders()):
            is_snapshot = folder.endswith("-full")
            has_later_merge = bool(current) and current[0].endswith("-merged")
            if (is_snapshot or not has_later_merge) and files.is_write_complete(
                self.spark, folder
            ):
                current.insert(0, folder)
                if is_snapshot:
                    break
        return current

    def _parts(self) -> tuple[DataFrame | None, DataFrame | None]:
        """Return the snapshot and the latest change per key since then. Either may be None."""
        folders = self._current_folders()
        schema = self.row_schema()
        snapshot_df = changes_df = None
        if folders and folders[0].endswith("-full"):
            snapshot_df = self.spark.read.schema(schema).parquet(folders.pop(0))
        if folders:
            delta_schema = StructType(list(schema)).add(DELETED, "boolean")
            changes_df = self.spark.read.schema(delta_schema).parquet(*folders)
        if len(folders) > 1:
            versioned_df = changes_df.withColumn("_file", col("_metadata.file_path"))
            changes_df = first_per_group(versioned_df, self.key, [desc("_file")]).drop(
                "_file"
            )
        return snapshot_df, changes_df

    def _write(self, df: DataFrame, kind: str) -> None:
        folders = self._folders()
        last_version = (
            int(folders[-1].rpartition("/")[2].partition("-")[0]) if folders else 0
        )
        df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.path}/{last_version + 1:010d}-{kind}"
        )
