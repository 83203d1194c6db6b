"""Deduplication of redelivered messages in a stream."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_messages(df: DataFrame, key: str) -> DataFrame:
    """Keep the first message for each ``key``, no matter how late its duplicates arrive.

    ``dropDuplicates`` tracks keys in state, but shuffles all duplicates of a key to the same task.
    Each input Arrow batch is deduplicated before the shuffle to limit skew from a producer stuck
    in a retry loop.
    """

    # Nested so it is pickled by value and executors don't need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(keys.unique(), value_set=keys))

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])
