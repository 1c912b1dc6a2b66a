"""Community detection on the trip graph, as an alternative to grouping locations by borough."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ridetally.graphs.components import connected_components
from ridetally.graphs.louvain import (
    Graph,
    CommunityAssignment,
    evaluate_assignment,
    optimise,
    with_communities,
)
from ridetally.operators.cleaning import valid_trips
from ridetally.operators.joins import broadcast_if_small
from ridetally.operators.lookup import clean_lookup
from ridetally.operators.totals import count_trips, sum_columns
from ridetally.schemas import DROPOFF_ID, PICKUP_ID, ROUTE
from ridetally.workspace import stage


def travel_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each linked location's borough, ``degree``, ``community`` and overall ``modularity``.

    Every community is connected and labelled with its minimum location id. The modularity is
    non-negative and at least that of grouping by borough.
    """
    edges = stage(_build_undirected_edges(trips))
    boroughs = clean_lookup(zones).select("locationid", "borough")
    locations = stage(
        edges.groupBy("locationid")
        .agg(F.sum("weight").alias("degree"))
        .join(broadcast_if_small(boroughs), "locationid", "left")
        .select("locationid", "borough", "degree")
    )
    (total_weight,) = locations.select(F.sum("degree")).first()
    if total_weight is None:
        return locations.selectExpr("*", "locationid AS community", "0D AS modularity")

    graph = Graph(edges, total_weight)
    assignment = _detect_communities(graph, locations)
    # Splitting into connected components keeps all internal edges, so modularity cannot decrease.
    internal_edges = with_communities(edges, assignment.members).filter(
        "community = other"
    )
    components = connected_components(internal_edges).withColumnRenamed(
        "component", "community"
    )
    communities = stage(locations.join(components, "locationid"))
    final_assignment = evaluate_assignment(graph, communities)
    assignment.release()
    final_assignment.release()
    return communities.withColumn("modularity", lit(float(final_assignment.modularity)))


def _build_undirected_edges(trips: DataFrame) -> DataFrame:
    """Build a symmetric edge list with a zero-weight self-loop on every node."""
    inter_zone_trips = valid_trips(trips).filter(col(PICKUP_ID) != col(DROPOFF_ID))
    stack_expr = "stack(4, a, b, n, b, a, n, a, a, 0L, b, b, 0L) AS (locationid, neighbour, weight)"
    return (
        count_trips(inter_zone_trips, ROUTE)
        .toDF("a", "b", "n")
        .selectExpr(stack_expr)
        .groupBy("locationid", "neighbour")
        .agg(*sum_columns("weight"))
    )


def _detect_communities(graph: Graph, locations: DataFrame) -> CommunityAssignment:
    """Run Louvain from singleton communities, restarting from the boroughs if they score higher."""
    singletons = evaluate_assignment(
        graph, locations.withColumn("community", col("locationid"))
    )
    borough_label = F.min("locationid").over(Window.partitionBy("borough"))
    by_borough = evaluate_assignment(
        graph, locations.withColumn("community", borough_label)
    )
    optimised = optimise(graph, singletons)
    if optimised.modularity >= by_borough.modularity:
        by_borough.release()
        return optimised
    optimised.release()
    return optimise(graph, by_borough)
