"""Community detection on a weighted graph using the Louvain method (Blondel et al., 2008).

``Graph.ties`` (``locationid``, ``neighbour``, ``weight``) lists every edge in both directions and
a self-loop, possibly of zero weight, on every node. ``members`` (``locationid``, ``degree``,
``community``) holds the initial assignment. Moves are evaluated for all nodes in parallel, and an
iteration is accepted only if it increases modularity, which is computed exactly.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ridetally.operators.joins import broadcast_if_small
from ridetally.operators.totals import sum_columns
from ridetally.workspace import StagingTables, temporary_stage

# Local moves stop once their total estimated modularity gain no longer exceeds this threshold.
MIN_MODULARITY_GAIN = 1e-3
# Negative modularity is worse than a single community, so accept any gain above rounding error.
_FLOAT_TOLERANCE = 1e-12


class CommunityAssignment(NamedTuple):
    """Each node's community, with the ``target`` and modularity ``gain`` of its best move.

    ``release`` drops the staging table backing ``members``.
    """

    members: DataFrame
    modularity: Fraction
    promised_gain: float
    keenest_mover: int
    release: Callable[[], None]

    @property
    def can_improve(self) -> bool:
        return self.promised_gain > (
            MIN_MODULARITY_GAIN if self.modularity >= 0 else _FLOAT_TOLERANCE
        )


class Graph(NamedTuple):
    ties: DataFrame
    total_weight: int


def optimise(graph: Graph, initial: CommunityAssignment) -> CommunityAssignment:
    """Run local moves, recurse on the coarsened community graph, then refine with local moves.

    Only the result's staging table is retained. ``initial`` is released once it is improved on.
    """
    local_optimum = _run_local_moves(graph, initial)
    grouped_edges = with_communities(graph.ties, local_optimum.members).groupBy(
        "community", "other"
    )
    nodes = local_optimum.members.selectExpr(
        "community AS locationid", "volume AS degree", "community"
    )
    with temporary_stage(
        grouped_edges.agg(*sum_columns("weight")).toDF(*graph.ties.columns)
    ) as edges:
        coarse_graph = graph._replace(ties=edges)
        singletons = evaluate_assignment(coarse_graph, nodes.distinct())
        if not singletons.can_improve:
            singletons.release()
            return local_optimum
        coarse_assignment = optimise(coarse_graph, singletons)

    merge_map = coarse_assignment.members.selectExpr("locationid AS part", "community")
    local_members = local_optimum.members.withColumnRenamed("community", "part")
    with temporary_stage(
        local_members.join(broadcast_if_small(merge_map), "part")
    ) as members:
        merged = evaluate_assignment(graph, members)
    local_optimum.release()
    coarse_assignment.release()
    return _run_local_moves(graph, merged)


def evaluate_assignment(graph: Graph, members: DataFrame) -> CommunityAssignment:
    """Compute the modularity of a community assignment and the best move for each node."""
    total_weight = graph.total_weight
    volume = F.sum("degree").over(Window.partitionBy("community"))
    neighbours = members.select("locationid", "degree", "community", volume)
    neighbours = neighbours.toDF("neighbour", "size", "other", "volume")
    # One row per node and adjacent community. Degree is non-null only for the node's own community.
    community_weights = (
        graph.ties.join(broadcast_if_small(neighbours), "neighbour")
        .repartition("locationid")
        .groupBy("locationid", "other", "volume")
        .agg(
            *sum_columns("weight"),
            expr("sum(IF(neighbour = locationid, 0, weight)) AS outward_weight"),
            expr("max(size) FILTER (WHERE neighbour = locationid) AS degree"),
        )
    )
    staging = StagingTables(members.sparkSession)
    moves = staging.write(_best_moves(community_weights, total_weight))
    internal_weight, squared_volumes, estimated_gain, max_gain_node = moves.selectExpr(
        "sum(weight)",
        "sum(CAST(degree AS DECIMAL(18)) * CAST(volume AS DECIMAL(18)))",
        "sum(greatest(gain, 0))",
        "max((gain, locationid)).locationid",
    ).first()
    modularity = Fraction(
        internal_weight * total_weight - int(squared_volumes), total_weight**2
    )
    return CommunityAssignment(
        moves, modularity, estimated_gain, max_gain_node, staging.release
    )


def with_communities(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Add each edge's source community as ``community`` and its neighbour's as ``other``."""
    labels = broadcast_if_small(members.select("locationid", "community"))
    return edges.join(labels, "locationid").join(
        labels.toDF("neighbour", "other"), "neighbour"
    )


def _best_moves(community_weights: DataFrame, total_weight: int) -> DataFrame:
    is_current = isnotnull("degree")
    degree = F.max("degree").over(Window.partitionBy("locationid"))
    # Edge weight from a node to a community, minus the weight expected under the null model.
    affinity = (
        col("outward_weight")
        - (col("volume") - zeroifnull("degree")) / total_weight * degree
    )
    best_target = F.max(when(~is_current, struct("pull", "volume", "other")))

    def get_current_value(name: str) -> Column:
        return F.max(when(is_current, col(name)))

    return (
        community_weights.withColumn("pull", affinity)
        .groupBy("locationid")
        .agg(
            get_current_value("other").alias("community"),
            *(
                get_current_value(name).alias(name)
                for name in ("degree", "volume", "weight")
            ),
            best_target.alias("target"),
            (
                (best_target["pull"] - get_current_value("pull")) * 2 / total_weight
            ).alias("gain"),
        )
    )


def _run_local_moves(graph: Graph, current: CommunityAssignment) -> CommunityAssignment:
    """Move nodes between communities until the estimated modularity gain is negligible.

    Simultaneous moves can cancel out. Each rejected proposal halves the fraction of nodes sampled,
    down to the single best move, which always increases modularity.
    """
    backoff = 0
    while current.can_improve:
        proposal = evaluate_assignment(graph, _apply_moves(current, share=0.5**backoff))
        if proposal.modularity > current.modularity:
            current.release()
            current, backoff = proposal, max(backoff - 1, 0)
        else:
            proposal.release()
            backoff += 1
    return current


def _apply_moves(assignment: CommunityAssignment, share: float) -> DataFrame:
    """Apply improving moves for a sampled ``share`` of nodes and for the highest-gain node.

    To stop two singletons from swapping, a sampled singleton only joins a community with a larger
    volume, with ties broken by community id.
    """
    sample_value = (
        xxhash64("locationid", lit(float(assignment.modularity))) / 2.0**64 + 0.5
    )
    avoids_swap = expr(
        "volume > degree OR volume < target.volume"
        " OR (volume = target.volume AND community < target.other)"
    )
    can_move = (avoids_swap & (sample_value <= share)) | (
        col("locationid") == assignment.keenest_mover
    )
    destination = when(can_move & (col("gain") > 0), col("target.other"))
    return assignment.members.withColumn(
        "community", coalesce(destination, "community")
    )
