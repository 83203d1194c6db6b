"""One k-means model per group, all fitted in the same passes over the points.

Every group, whatever its size, is first condensed to a weighted grid of bounded size, on which one
task finds the starting centres. The models then become rows of a table that is joined to all points
and refined until each has settled on them. So neither the number of groups nor the size of one is
limited by a single machine.
"""

import warnings
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asinh,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    rint,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tillroll.operators.joins import Lookup
from tillroll.operators.kmeans import (
    COST_TOLERANCE,
    MAX_ITERATIONS,
    NEGLIGIBLE,
    NotSettledWarning,
    mean_point,
    nearest_of,
)
from tillroll.sources.tables import stage

# Cells are a tenth of a deviation wide near the mean and widen in proportion further out. The
# z-scores of ten billion points then fit in 250 cells per feature.
CELLS_PER_DEVIATION = 10


def cluster_per_group(
    points: DataFrame,
    group: str,
    features: Sequence[str],
    k: int,
    seed: int,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add each point's ``cluster``, 0 to k - 1, within its ``group``.

    A group gets ``k`` non-empty clusters, or one per distinct point if it has fewer, with centres
    that meet ``COST_TOLERANCE``. If ``max_iterations`` don't suffice, a ``NotSettledWarning`` says
    so. ``points`` should be materialized, and standardised within each group.
    """
    moving = count_if(~col("settled"))
    start = _fit_initial_centroids(
        _aggregate_to_cells(points, group, features), group, k, seed
    )
    models = Lookup(start.withColumn("settled", lit(False)), [group], moving=moving)
    for _ in range(max_iterations):
        if not models.measured["moving"]:
            break
        placed = models.join(points.select(group, *features)).filter("NOT settled")
        moved = _update_centroids(
            models.join(_compute_cluster_stats(placed, group, features, k)), group, k
        )
        everything = moved.unionByName(models.table.filter("settled")).repartition(
            group
        )
        # A checkpoint keeps its plan's size estimate, which the two joins would square in every
        # iteration until that number alone fills the heap. Files are known by their real size.
        models = Lookup(stage(everything, "cluster-models"), [group], moving=moving)
    if unsettled := models.measured["moving"]:
        complaint = f"{unsettled} groups haven't settled in {max_iterations} iterations"
        warnings.warn(complaint, NotSettledWarning, 2)
    cluster = _nearest_centroid(features, k)["cluster"]
    return models.join(points).select(*points.columns, cluster.alias("cluster"))


def _aggregate_to_cells(
    points: DataFrame, group: str, features: Sequence[str]
) -> DataFrame:
    """The ``mean`` and ``size`` of each group's cells."""
    cell = [rint(asinh(name) * CELLS_PER_DEVIATION) for name in features]
    measures = mean_point(features).alias("mean"), count("*").alias("size")
    return points.groupBy(group, *cell).agg(*measures).select(group, "mean", "size")


def _fit_initial_centroids(
    cells: DataFrame, group: str, k: int, seed: int
) -> DataFrame:
    """Per group, up to ``k`` ``centres`` from k-means++ on its cells."""

    # Nested, so that it travels with the task and the executors need no copy of this package.
    def fit(own: pa.Table) -> pa.Table:
        places, sizes = np.array(own["mean"].to_pylist()), own["size"].to_numpy()
        in_order = np.lexsort(places.T)
        places, sizes = places[in_order], sizes[in_order]

        def costs(centres: list[np.ndarray]) -> np.ndarray:
            return np.array(
                [np.square(places - centre).sum(axis=1) for centre in centres]
            )

        random, odds, centres = np.random.default_rng(seed), sizes, []
        while len(centres) < k and odds.any():
            centres.append(random.choice(places, p=odds / odds.sum()))
            odds = sizes * costs(centres).min(axis=0)
        for _ in range(MAX_ITERATIONS):
            labels, before = costs(centres).argmin(axis=0), centres
            centres = [
                np.average(places, 0, sizes * (labels == n)) for n in np.unique(labels)
            ]
            if np.array_equal(centres, before):
                break
        return pa.table(
            {group: own[group][:1], "centres": [np.array(centres).tolist()]}
        )

    schema = StructType([cells.schema[group]]).add(
        "centres", ArrayType(ArrayType(DoubleType()))
    )
    return cells.groupBy(group).applyInArrow(fit, schema.toNullable())


def _nearest_centroid(features: Sequence[str], k: int) -> Column:
    axes = range(len(features))
    return nearest_of(
        features, {n: [f"get(centres, {n})[{a}]" for a in axes] for n in range(k)}
    )


def _compute_cluster_stats(
    placed: DataFrame, group: str, features: Sequence[str], k: int
) -> DataFrame:
    """Per group: the ``mean`` and mean ``cost`` of its ``clusters``, and the farthest point."""
    near = placed.withColumn("near", _nearest_centroid(features, k)).select(
        group, *features, "near.*"
    )
    clusters = near.groupBy(group, "cluster").agg(
        mean_point(features).alias("mean"),
        avg("cost").alias("cost"),
        F.max("cost").alias("highest_cost"),
        array(*[max_by(name, "cost") for name in features]).alias("farthest"),
    )
    return clusters.groupBy(group).agg(
        expr("sort_array(collect_list(struct(cluster, mean, cost))) AS clusters"),
        F.max("highest_cost").alias("highest_cost"),
        max_by("farthest", "highest_cost").alias("farthest"),
    )


def _update_centroids(measured: DataFrame, group: str, k: int) -> DataFrame:
    """A settled model keeps the centres that were shown to be so; the others move to the means.

    One that is short of clusters also gains a centre, on the point farthest from the others.
    """
    steps = (
        "zip_with(c.mean, centres[c.cluster], (mean, centre) -> pow(mean - centre, 2))"
    )
    gain = f"aggregate({steps}, 0D, (sum, step) -> sum + step)"
    at_rest = expr(
        f"forall(clusters, c -> {gain} <= {COST_TOLERANCE} * c.cost + {NEGLIGIBLE})"
    )
    grows = (size("clusters") < k) & (col("highest_cost") > NEGLIGIBLE)
    settled = at_rest & ~grows
    means = col("clusters.mean")
    moved_on = when(grows, array_append(means, col("farthest"))).otherwise(means)
    centres = when(settled, col("centres")).otherwise(moved_on)
    return measured.select(group, centres.alias("centres"), settled.alias("settled"))
