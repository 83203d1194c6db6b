"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps is
logarithmic in the path length, and the edge count never increases.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from tillroll.operators.joins import Lookup
from tillroll.scratch import materialize


def connected_components(df: DataFrame) -> DataFrame:
    """Label each node of a two-column edge list with the smallest node in its component.

    Returns ``node`` and ``component``. A component's smallest node is its own label and is omitted.
    """
    edges = df.select(greatest(*df.columns), least(*df.columns)).toDF("high", "low")
    for step in cycle((_large_star, _small_star)):
        edges = materialize(edges.filter("high != low").distinct())
        parents = _build_parent_lookup(edges)
        if not parents.measured["tangled"]:
            return edges.toDF("node", "component")
        edges = step(edges, parents)


def _build_parent_lookup(edges: DataFrame) -> Lookup:
    """Map each node to its parent: its smallest neighbour, if smaller than the node itself.

    The graph has converged to a set of stars once every node with a parent has degree 1.
    """
    adjacency = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, smaller)")
    nodes = adjacency.groupBy("node").agg(
        F.min("smaller").alias("parent"), count("*").alias("edges")
    )
    unconverged_count = count_if(col("edges") > 1)
    return Lookup(
        nodes.filter("parent IS NOT NULL"), ["node"], tangled=unconverged_count
    )


def _large_star(edges: DataFrame, parents: Lookup) -> DataFrame:
    """Reconnect each node's larger neighbours to its parent."""
    joined = parents.join(edges.withColumnRenamed("low", "node"), "left")
    return joined.selectExpr("high", "coalesce(parent, node) AS low")


def _small_star(edges: DataFrame, parents: Lookup) -> DataFrame:
    """Reconnect each node's smaller neighbours to its parent, keeping only its own parent edge."""
    joined = parents.join(edges.withColumnRenamed("high", "node"))
    return joined.selectExpr("if(low = parent, node, low) AS high", "parent AS low")
