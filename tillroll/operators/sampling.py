"""Stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, row_number, struct

from tillroll.functions.columns import deterministic_uniform
from tillroll.operators.joins import Lookup

NUM_BUCKETS = 4_096


def physical_row_id() -> Column:
    """Return a Parquet row's location, which is unique for duplicates and stable across splits."""
    return struct("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ceil(n / one_in) of each stratum's n rows, adding n as ``stratum_rows``.

    Each row gets a uniform random score derived from the seed and its unique ``id_col``, and the
    lowest scores are selected. A first pass counts rows per score bucket to find the buckets that
    fill each stratum's quota; the second pass shuffles only the rows in those buckets.
    """
    score = deterministic_uniform(lit(seed), id_col)
    scored = df.withColumns(
        {"_ticket": score, "_band": (score * NUM_BUCKETS).cast("int")}
    )

    stratum_window = Window.partitionBy(*strata)
    stratum_rows = F.sum("count").over(stratum_window)
    preceding_rows = F.sum("count").over(stratum_window.orderBy("_band")) - col("count")
    buckets = scored.groupBy(*strata, "_band").count()
    buckets = buckets.withColumns(
        {
            "stratum_rows": stratum_rows,
            "_quota": ceil(stratum_rows / one_in) - preceding_rows,
        }
    )
    selected_buckets = buckets.filter(col("_quota") > 0).drop("count")

    candidates = Lookup(selected_buckets, [*strata, "_band"]).join(scored)
    rank = row_number().over(
        Window.partitionBy(*strata, "_band").orderBy("_ticket", id_col)
    )
    sampled = candidates.withColumn("_rank", rank).filter(col("_rank") <= col("_quota"))
    return sampled.select(*df.columns, "stratum_rows")
