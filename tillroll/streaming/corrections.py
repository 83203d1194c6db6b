"""Apply a change data capture (CDC) stream to the stored fact table."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.incremental.changes import get_latest_changes
from tillroll.plans.star.schema import FACT_COLUMNS
from tillroll.scratch import new_scratch_folder
from tillroll.sources.tables import read_table, stream_table
from tillroll.streaming.runner import for_each_batch, get_keyed_table


def maintain_corrected_fact(
    changes_df: DataFrame, folder: str, history_df: DataFrame
) -> DataFrame:
    """Apply changes to the fact table and return it. The first run loads it from ``history_df``.

    The state store holds the latest change per order line, including deletes, so a late-arriving
    older change cannot overwrite a newer one or restore a deleted line. Each batch writes only the
    lines it affects.
    """
    fact_df = history_df.select("row_id", *FACT_COLUMNS)
    table = get_keyed_table(fact_df, folder, ["row_id"])
    table.start_from(fact_df)
    latest_changes_df = get_latest_changes(changes_df, FACT_COLUMNS)
    for_each_batch(
        latest_changes_df, folder, lambda batch_df, _: table.upsert(batch_df)
    )
    return table.read()


def stream_fact_corrections(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream corrections into the fact table, handling duplicate and out-of-order changes."""
    folder = folder or new_scratch_folder(spark, "corrected-fact")
    changes_df = stream_table(spark, data_dir, "order_changes")
    history_df = read_table(spark, data_dir, "order_history")
    return maintain_corrected_fact(changes_df, folder, history_df)
