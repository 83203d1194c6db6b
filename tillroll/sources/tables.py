"""Parquet I/O for the standard input tables and for job outputs."""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.scratch import new_scratch_folder
from tillroll.session import run_concurrently
from tillroll.sources.files import SUCCESS_MARKER_OPTIONS, is_write_complete
from tillroll.sources.schemas import (
    TABLE_TYPES,
    TABLES_WITHOUT_ROW_IDS,
    to_ddl,
    require_columns,
    working_name,
)

# Caps the micro-batch size, which limits reprocessing after a restart.
BYTES_PER_BATCH = 64 << 30
# By default, a file stream ignores files modified more than a week before the newest one.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# Writer option that sets the prefix of output file names.
FILE_PREFIX_OPTION = "mapreduce.output.basename"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a standard table, which may be a Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, all_columns: bool | None = None
) -> DataFrame:
    """Read a standard table with its declared column names and types.

    Column names as written by the cleaning job are also accepted. Missing columns raise an error,
    since Spark would silently read them as null. With ``all_columns``, extra columns are appended
    under normalized names. This is the default for the raw extract, where they distinguish rows.
    """
    path = table_path(data_dir, name)
    types = TABLE_TYPES[name]
    file_schema = spark.read.parquet(path).schema
    stored_names = {working_name(column): column for column in file_schema.names}
    if name in TABLES_WITHOUT_ROW_IDS:
        stored_names.setdefault("row_id", "row_id")
    require_columns(stored_names, types, f"the table {path}")
    schema = StructType.fromDDL(
        to_ddl({stored_names[column]: dtype for column, dtype in types.items()})
    )
    if all_columns or (all_columns is None and name == "raw_orders"):
        extra_fields = [
            field for field in file_schema if working_name(field.name) not in types
        ]
        schema = StructType([*schema, *extra_fields])
    return (
        spark.read.schema(schema).parquet(path).toDF(*map(working_name, schema.names))
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a standard table as a file stream with its declared schema."""
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(to_ddl(TABLE_TYPES[name]))
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, **UNLIMITED_FILE_AGE_OPTIONS
    ).parquet(pattern)


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back.

    With ``rebalance``, small partitions are written as one file and large ones are split across
    tasks by size. This requires a shuffle, which isn't worthwhile for only a few partitions.
    """
    if partition_by and rebalance:
        rows = rows.hint("rebalance", *partition_by)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.options(**SUCCESS_MARKER_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_once(rows: DataFrame, path: str) -> DataFrame:
    """Return the table at ``path``, writing ``rows`` first unless a completed write exists."""
    if is_write_complete(rows.sparkSession, path):
        return rows.sparkSession.read.schema(rows.schema).parquet(path)
    return save_table(rows, path)


def append_rows(rows: DataFrame, path: str) -> DataFrame:
    """Append ``rows`` to the Parquet table at ``path`` and read back only the new files."""
    prefix = f"part-{uuid.uuid4().hex}"
    rows.write.options(
        **SUCCESS_MARKER_OPTIONS, **{FILE_PREFIX_OPTION: prefix}
    ).parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(
        path, pathGlobFilter=f"{prefix}*"
    )


def save_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Save several tables concurrently, each under its name in ``folder``."""
    spark = next(iter(tables.values())).sparkSession
    tasks = {
        name: partial(save_table, df, f"{folder}/{name}") for name, df in tables.items()
    }
    return run_concurrently(spark, tasks)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a wide DataFrame to scratch Parquet so later reads can prune columns."""
    return save_table(rows, new_scratch_folder(rows.sparkSession, label))


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few tuples via Arrow, so reading it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema.toNullable())
