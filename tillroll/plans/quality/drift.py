"""Drift detection: check whether thresholds fitted on a baseline extract still suit newer data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log, trunc, when

from tillroll.functions.amounts import known, sum_counts
from tillroll.operators.cleaning import QUARTILES, Fences, count_deduplicated_values
from tillroll.operators.quantiles import exact_quantiles
from tillroll.sources.tables import read_table

NUM_BINS = 10
DECILES = [i / NUM_BINS for i in range(1, NUM_BINS)]
# Added to each bin's count so that an empty bin doesn't make the stability index infinite.
SMOOTHING = 0.5


def compute_amount_drift(
    lines: DataFrame, baseline: DataFrame, group_col: str
) -> DataFrame:
    """Measure sales drift for each group of deduplicated ``lines`` against a raw ``baseline``.

    ``outlier_share`` is the fraction of the group's ``amounts`` outside the baseline's fences;
    ``baseline_outlier_share`` is the same fraction for the baseline. ``stability_index`` is the
    population stability index (PSI) over the baseline's deciles. As a rule of thumb, below 0.1
    means little drift and above 0.25 means the thresholds should be refitted.
    """
    base_counts = count_deduplicated_values(baseline, ["sales"])
    probs = {"sales": [*QUARTILES, *DECILES]}
    q1, q3, *deciles = exact_quantiles(base_counts, probs, weight="count")["sales"]
    bin_index = sum((col("sales") > lit(edge)).cast("int") for edge in deciles)
    is_outlier = (~Fences(q1, q3).keeps("sales")).cast("double")

    def summarize_amounts(value_counts: DataFrame, *group_cols: str) -> DataFrame:
        binned = value_counts.filter(known("sales").isNotNull()).withColumn(
            "band", bin_index
        )
        return binned.groupBy(*group_cols).agg(
            sum_counts("count").alias("amounts"),
            (F.sum(is_outlier * col("count")) / F.sum("count")).alias("outlier_share"),
            array(*map(_smoothed_bin_share, range(NUM_BINS))).alias("shares"),
        )

    expected = summarize_amounts(base_counts).first()
    shares = col("shares")
    psi = sum(
        (shares[i] - base) * log(shares[i] / base)
        for i, base in enumerate(expected.shares)
    )
    return summarize_amounts(lines.withColumn("count", lit(1)), group_col).select(
        group_col,
        "amounts",
        "outlier_share",
        lit(expected.outlier_share).cast("double").alias("baseline_outlier_share"),
        when(lit(expected.amounts > 0), psi).alias("stability_index"),
    )


def _smoothed_bin_share(band: int) -> Column:
    bin_count = sum_counts(when(col("band") == band, col("count")))
    return (bin_count + SMOOTHING) / (sum_counts("count") + SMOOTHING * NUM_BINS)


def feed_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's monthly sales drift against the raw extract used to fit its thresholds."""
    month = trunc(col("sent_at").cast("date"), "month").alias("sent_month")
    lines = (
        read_table(spark, data_dir, "order_feed")
        .select("row_id", month, "sales")
        .distinct()
    )
    return compute_amount_drift(
        lines, read_table(spark, data_dir, "raw_orders"), "sent_month"
    )
