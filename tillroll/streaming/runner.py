"""Run streaming queries that write to tables.

A job's folder contains its ``table`` and ``checkpoint``. By default, each run processes new data in
bounded micro-batches and then returns, so it can be driven by a scheduler. If ``INTERVAL_SETTING``
is set, the query runs until stopped, which keeps its state loaded. A job can switch between the two
trigger modes on any restart.
"""

import logging
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillroll.sources.keyed import KeyedTable

log = logging.getLogger(__name__)

# Processing-time trigger interval for long-running streams, such as "30 seconds".
INTERVAL_SETTING = "spark.tillroll.stream.interval"

# Late data is always accepted, so state is never evicted. RocksDB keeps it on executor disks rather
# than on the heap, and changelog checkpointing saves only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def append_to_table(df: DataFrame, folder: str) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics and return the table."""
    path = f"{folder}/table"
    _run_query(
        df.sparkSession, df.writeStream.format("parquet").option("path", path), folder
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_keyed_table(df: DataFrame, folder: str, key: Sequence[str]) -> KeyedTable:
    """Return the job's output table, using the schema of ``df``."""
    return KeyedTable(df.sparkSession, f"{folder}/table", key, df.schema)


def upsert_to_table(agg_df: DataFrame, folder: str, key: Sequence[str]) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation and return the table.

    Rows contain running totals rather than increments, so replaying a batch is idempotent.
    """
    table = get_keyed_table(agg_df, folder, key)
    for_each_batch(agg_df, folder, lambda batch_df, _: table.upsert(batch_df))
    return table.read()


def for_each_batch(
    df: DataFrame, folder: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` with each micro-batch's new or updated rows and a 1-based load number.

    After a restart, the last batch may be replayed with the same load number.
    """
    writer = df.writeStream.outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, batch_id + 1)
    )
    _run_query(df.sparkSession, writer, folder)


def _run_query(spark: SparkSession, writer: DataStreamWriter, folder: str) -> None:
    interval = spark.conf.get(INTERVAL_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.queryName(folder).trigger(**trigger)
    with _query_start_lock, _apply_default_settings(spark, STATE_SETTINGS):
        query = writer.start(checkpointLocation=f"{folder}/checkpoint")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if progress := query.lastProgress:
        log.info("stream %s stands at batch %d", folder, progress["batchId"])


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. A query copies them on start."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
