"""Segmentation diagnostics: choice of cluster count and sensitivity to the random seed."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from tillroll.operators import kmeans
from tillroll.plans.customers.model import SEGMENTS, Population
from tillroll.plans.customers.rfm import get_customers_with_complete_rfm
from tillroll.scratch import materialize
from tillroll.session import run_concurrently
from tillroll.sources.tables import read_table, create_small_dataframe

SWEEP_SCHEMA = (
    "k int, segment int, recency_z double, frequency_z double, monetary_z double,"
    " customers bigint, cost double"
)


def sweep_segment_counts(population: Population, max_k: int = 8) -> DataFrame:
    """Return each segment's centroid, size and sum of squared distances for k = 2 to ``max_k``.

    The fits are independent, so the cost for k may exceed the cost for k - 1. Such a fit is
    replaced by the k - 1 fit plus one new centroid, so the total cost never increases with k.
    """
    points = population.points
    features = population.scaler.outputs

    def summarize_clusters(k: int, centroids: kmeans.Centres) -> list[tuple]:
        nearest = kmeans.nearest(features, centroids)
        stats = points.groupBy(nearest["cluster"]).agg(
            F.count("*"), F.sum(nearest["cost"])
        )
        return [
            (k, n, *centroids[n], size, cost)
            for n, size, cost in sorted(stats.collect())
        ]

    def fit(k: int) -> tuple[kmeans.Centres, list[tuple]]:
        centroids = population.fit(k).centres
        return centroids, summarize_clusters(k, centroids)

    def total_cost(k: int) -> float:
        return sum(cost for *_, cost in fits[k][1])

    k_values = range(2, kmeans.distinct_points(points, features, max_k) + 1)
    fits = run_concurrently(points.sparkSession, {k: partial(fit, k) for k in k_values})
    for k in k_values[1:]:
        if total_cost(k) > total_cost(k - 1):
            extended_centroids = kmeans.grow(points, features, fits[k - 1][0], k)
            fits[k] = extended_centroids, summarize_clusters(k, extended_centroids)
    rows = [segment for _, segments in fits.values() for segment in segments]
    return create_small_dataframe(points.sparkSession, rows, SWEEP_SCHEMA)


def compute_segment_stability(
    population: Population, seeds: Sequence[int] = range(1, 6)
) -> DataFrame:
    """Return each customer's segment per seed and the share of runs that agree with the first.

    Cluster labels are arbitrary, so each run is relabelled to best match the first run.
    """
    points = population.points
    features = population.scaler.outputs
    fit_tasks = {
        run: partial(population.fit, seed=seed) for run, seed in enumerate(seeds)
    }
    models = run_concurrently(points.sparkSession, fit_tasks).values()
    labels = array(
        *[kmeans.nearest(features, model.centres)["cluster"] for model in models]
    )
    labelled = materialize(points.select("customer_id", labels.alias("labels")))

    label_pairs = labelled.selectExpr(
        "posexplode(labels) AS (run, own)", "labels[0] AS first"
    )
    overlaps: dict[int, dict[tuple[int, int], int]] = {run: {} for run in fit_tasks}
    for run, label, ref_label, count in (
        label_pairs.groupBy("run", "own", "first").count().collect()
    ):
        overlaps[run][label, ref_label] = count
    aligned_labels = [
        lit(align_segment_labels(overlap, SEGMENTS))[col("labels")[run]]
        for run, overlap in overlaps.items()
    ]
    aligned = labelled.select("customer_id", array(*aligned_labels).alias("segments"))
    match_count = F.size(
        F.filter("segments", lambda segment: segment == col("segments")[0])
    )
    return aligned.withColumn("agreement", match_count / len(seeds))


def align_segment_labels(
    overlap: Mapping[tuple[int, int], int], num_segments: int
) -> list[int]:
    """Return the label permutation that maximizes the sum of ``overlap[label, new_label]``."""

    def count_matches(permutation: tuple[int, ...]) -> int:
        return sum(overlap.get(pair, 0) for pair in enumerate(permutation))

    return list(max(permutations(range(num_segments)), key=count_matches))


def rfm_segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two to eight segments to validate the choice of four."""
    customers = get_customers_with_complete_rfm(
        read_table(spark, data_dir, "order_history")
    )
    return sweep_segment_counts(Population.of(customers))


def rfm_segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment under five seeds to show which assignments are stable."""
    customers = get_customers_with_complete_rfm(
        read_table(spark, data_dir, "order_history")
    )
    return compute_segment_stability(Population.of(customers))
