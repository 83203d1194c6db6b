"""Variants of the customer segmentation: reproducible, per state, and scored with a saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, isnotnull, lit, log1p, when

from tillroll.operators import kmeans
from tillroll.operators.grouped_kmeans import cluster_per_group
from tillroll.operators.ranking import add_running_totals
from tillroll.operators.scaling import Scaler, standardize_within, z_names
from tillroll.plans.customers.lifecycle import (
    DAYS_PER_YEAR,
    compute_current_and_prior_totals,
)
from tillroll.plans.customers.model import SEED, SEGMENTS, Population, SegmentModel
from tillroll.plans.customers.rfm import (
    RFM_METRICS,
    customer_totals,
    get_customers_with_complete_rfm,
    latest,
    select_rfm_output,
    with_rfm_metrics,
)
from tillroll.scratch import materialize, new_scratch_folder
from tillroll.sources.tables import read_table

REPRODUCIBLE_ITERATIONS = 20


def fit_deterministic_segments(
    lines: DataFrame, num_segments: int = SEGMENTS
) -> DataFrame:
    """Assign each customer a segment using deterministic k-means.

    Clusters are initialized as equal-sized recency buckets, and means use exact sums, so the result
    is independent of partitioning. Plain RFM metrics are log-transformed so that one very large
    account doesn't dominate the scale.
    """
    log_metrics = [log1p(greatest(name, lit(0))).alias(name) for name in RFM_METRICS]
    customers = get_customers_with_complete_rfm(lines, paired=False)
    ranked = add_running_totals(
        customers, ["recency", "customer_id"], {"customers": lit(1)}
    )
    initial_segment = expr(
        f"int(({num_segments} * (customers_so_far - 1)) div customers_in_all) AS start"
    )
    customers = materialize(ranked.select("customer_id", *log_metrics, initial_segment))
    scaler = Scaler.fit(customers, RFM_METRICS).rounded()
    points = scaler.transform(customers)

    segment, centroids = col("start"), None
    for _ in range(REPRODUCIBLE_ITERATIONS):
        means = kmeans.cluster_means(points, scaler.outputs, segment)
        if means == centroids:
            break
        segment = kmeans.nearest(scaler.outputs, means)["cluster"]
        centroids = means
    return points.select("customer_id", segment.alias("segment"))


def fit_segments_per_group(
    lines: DataFrame, group_col: str, num_segments: int = SEGMENTS
) -> DataFrame:
    """Fit a separate segmentation per ``group_col`` value, on plain RFM metrics in that group."""
    totals = customer_totals(lines.filter(isnotnull(group_col)), group_col)
    customers = with_rfm_metrics(
        totals.dropna(subset="last_order_date"), latest(lines), paired=False
    )
    customers = materialize(customers.select(group_col, "customer_id", *RFM_METRICS))
    points = materialize(standardize_within(customers, group_col, RFM_METRICS))
    clustered = cluster_per_group(
        points, group_col, z_names(RFM_METRICS), num_segments, SEED
    )
    return clustered.select(
        group_col, "customer_id", *RFM_METRICS, col("cluster").alias("segment")
    )


def score_with_earlier_model(
    lines: DataFrame, model_path: str, lookback_days: int = DAYS_PER_YEAR
) -> DataFrame:
    """Fit and save the model as of ``lookback_days`` ago, then score prior and current metrics."""
    spark = lines.sparkSession
    totals = materialize(compute_current_and_prior_totals(lines, lookback_days))
    prior = with_rfm_metrics(
        totals.select("customer_id", "now", "then.*"), col("as_of")
    )
    training = prior.filter("lines > 0").select("customer_id", *RFM_METRICS)
    Population.of(training).fit().save(spark, model_path)

    model = SegmentModel.load(spark, model_path)
    prior_segment = when(col("lines") > 0, col("segment")).alias("segment_then")
    current = model.assign(prior).select("customer_id", prior_segment, "now.*")
    scored = model.assign(with_rfm_metrics(current, col("as_of")), "segment_now")
    return select_rfm_output(scored, "segment_then", "segment_now")


def rfm_segments_reproducible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four customer segments that are reproducible on any Spark cluster."""
    return fit_deterministic_segments(read_table(spark, data_dir, "order_history"))


def rfm_segments_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four customer segments per state for local campaigns."""
    return fit_segments_per_group(read_table(spark, data_dir, "order_history"), "state")


def score_with_saved_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and save a segment model as of a year ago, then use it to score current customers."""
    folder = folder or new_scratch_folder(spark, "segment-model")
    lines = read_table(spark, data_dir, "order_history")
    return score_with_earlier_model(lines, folder)
