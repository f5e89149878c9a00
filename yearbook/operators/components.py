"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths halve with each iteration,
the edge count never grows, and no step collects a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.operators.sizing import materialise_if_large
from yearbook.operators.skew import skew_join
from yearbook.sources.scratch import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialise_if_large(edges.groupBy("high").agg(F.min("low").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum node in its neighbourhood."""
    joined = skew_join(
        edges, _min_neighbours(edges).toDF("low", "lowest"), ["low"], "left"
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = skew_join(edges, _min_neighbours(edges), ["high"])
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(node.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return degrees.filter("is_high = 1 AND links > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum ID in its component.

    Roots and isolated nodes are omitted.
    """
    endpoints = F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias(
        "low"
    )
    current_edges = materialize(
        edges.select(*endpoints).filter("high > low").distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialise_if_large(_large_star(current_edges)))
        )
    return current_edges.toDF("node", "root")
