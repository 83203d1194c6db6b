"""Helpers for reading documents, building document keys and processing text in Arrow batches."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillroll.functions.columns import deterministic_uniform
from tillroll.sources.files import total_bytes
from tillroll.sources.tables import table_path

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Intermediate arrays take tens of bytes per byte of text, so this bounds Python worker memory.
BATCH_BYTES = 3 << 20
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark doesn't create input splits smaller than this.
MIN_SPLIT_BYTES = 4 << 20

# Composite key that distinguishes documents with null or duplicate ids.
DOCUMENT_KEY = ["doc_id", "text_hash"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table in ``data_dir``, repartitioning small input to use all cores."""
    path = table_path(data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    documents_df = spark.read.parquet(path)
    if total_bytes(spark, path) < parallelism * MIN_SPLIT_BYTES:
        return documents_df.repartition(parallelism)
    return documents_df


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def document_key_columns() -> list[Column]:
    """Return the expressions for the ``DOCUMENT_KEY`` columns."""
    return [document_id(), xxhash64("text").alias("text_hash")]


def to_keyed_rows(df: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return df.select(*document_key_columns(), struct("*").alias("row"))


def sample_documents(df: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample about ``sample_size`` documents, or all if there are no more."""
    return df.where(deterministic_uniform("doc_id", "text") * df.count() <= sample_size)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def apply_arrow_udf(
    spark: SparkSession, func: Callable, result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to ``columns`` as a scalar Arrow UDF that returns one value per row."""
    configure_arrow_batch_size(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*arrays):
        return pa.array(func(*arrays), arrow_type)

    return arrow_udf(process_batch, spark_type)(*columns)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Transform each Arrow batch with ``func``, which returns a dict of output columns."""
    configure_arrow_batch_size(df.sparkSession)
    batch_schema = arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch), batch_schema) for batch in batches
        ),
        schema,
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return pa.schema(to_arrow_type(DataType.fromDDL(schema)))


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, clean up each action's shuffle files as soon as it finishes."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
