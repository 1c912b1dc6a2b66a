"""Connected components of a duplicate graph, where one component may hold a third of all nodes."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when

from ridetally.operators.joins import broadcast_if_small
from ridetally.workspace import StagingTables


def component_roots(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Large-star and small-star steps alternate (Kiveris et al., 2014) until every component is a
    star, in a number of steps roughly logarithmic in its size. The edge count never grows.
    Each step is an aggregation and a join, so no task collects a node's adjacency list.
    """
    staging = StagingTables(pairs_df.sparkSession, keep=2)
    node = col("node")
    neighbour = col("other")
    min_neighbour = col("least")
    edges_df = pairs_df.toDF("node", "other")
    while True:
        edges_df = staging.write(edges_df.filter(node != neighbour).distinct())
        symmetric_edges_df = edges_df.union(edges_df.select(neighbour, node))
        neighbour_bounds_df = staging.write(
            symmetric_edges_df.groupBy(node).agg(
                F.min(neighbour).alias("least"), F.max(neighbour).alias("most")
            )
        )
        roots_df = neighbour_bounds_df.select(
            node, least(node, min_neighbour).alias("root")
        )
        if (
            neighbour_bounds_df.filter(
                (min_neighbour < node) & (min_neighbour != col("most"))
            ).count()
            == 0
        ):
            return roots_df
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star_df = staging.write(
            symmetric_edges_df.filter(neighbour > node)
            .join(broadcast_if_small(roots_df), "node")
            .select(neighbour.alias("node"), col("root").alias("other"))
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        min_neighbours_df = large_star_df.groupBy(node).agg(
            F.min(neighbour).alias("least")
        )
        edges_df = large_star_df.join(
            broadcast_if_small(min_neighbours_df), "node"
        ).select(
            when(neighbour == min_neighbour, node).otherwise(neighbour).alias("node"),
            min_neighbour.alias("other"),
        )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run task-local union-find on the pairs, updating ``roots`` in place to each set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
