"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never grows, and the number of steps is logarithmic in the size of the largest
component. Every step is checkpointed, so at most one step is recomputed after an executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seedsift.operators.skew import join_skewed_groups
from seedsift.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots and isolated nodes have no row in the output.
    """
    edges = materialize(_canonicalize_edges(edges))
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        neighbor_stats = materialize(_aggregate_neighbors(symmetric_edges))
        # Converged once the graph is a star forest: any node with a smaller neighbor has degree 1.
        if neighbor_stats.filter("smallest < node AND degree > 1").isEmpty():
            return edges.toDF("node", "root")

        # Large-star: connect each node's larger neighbors to the minimum of it and its neighbors.
        large_star = join_skewed_groups(
            symmetric_edges.filter("other > node"),
            neighbor_stats,
            "node",
            "degree",
            "other",
        )
        edges = materialize(
            _canonicalize_edges(large_star.select("other", F.least("node", "smallest")))
        )

        # Small-star: connect each node and its smaller neighbors to its smallest neighbor.
        smaller_neighbor_stats = materialize(_aggregate_neighbors(edges))
        small_star = join_skewed_groups(
            edges, smaller_neighbor_stats, "node", "degree", "other"
        ).select("other", "smallest")
        edges = materialize(
            _canonicalize_edges(
                small_star.union(smaller_neighbor_stats.select("node", "smallest"))
            )
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that ``node`` > ``other``, and deduplicate."""
    pairs = edges.toDF("a", "b").filter("a != b")
    return pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS other").distinct()


def _aggregate_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.min("other").alias("smallest"), F.count("*").alias("degree")
    )
