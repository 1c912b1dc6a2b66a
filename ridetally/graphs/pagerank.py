"""PageRank centrality of locations in the trip graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, when, zeroifnull

from ridetally.operators.cleaning import valid_trips
from ridetally.operators.totals import count_trips, sum_columns
from ridetally.schemas import ROUTE
from ridetally.workspace import checkpoint

DAMPING = 0.85
TOLERANCE = 0.001

_STEPS_PER_CHECKPOINT = 8


def location_pagerank(
    trips: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute pickups, dropoffs and the PageRank ``score`` for every location with a valid trip.

    The random walk follows an outgoing trip with probability ``damping``. Otherwise, or at a
    dangling node, it teleports to a random location. Iteration stops once every score is provably
    within the relative ``tolerance``: if no score changes by more than a given fraction of the
    teleport term, that fraction also bounds each score's relative error.
    """
    routes = checkpoint(
        count_trips(valid_trips(trips), ROUTE).toDF("source", "target", "trips")
    )
    locations = checkpoint(_aggregate_locations(routes))
    edges = checkpoint(_build_transition_edges(routes, locations))

    scores = locations.select(
        col("locationid").alias("source"), lit(1.0).alias("score")
    )
    teleport = 1 - damping
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = _update_scores(edges, scores, teleport, damping)
        scores = checkpoint(scores)
        total_score, max_delta, next_teleport = scores.select(
            F.sum("score"),
            zeroifnull(F.max(F.abs(col("score") - col("previous")))),
            avg(col("score") * when(col("has_trips"), 1 - damping).otherwise(1.0)),
        ).first()
        # Normalizing the scores to sum to one can double the error, so use a tighter threshold.
        if max_delta <= teleport * tolerance / (2 + tolerance):
            break
        teleport = next_teleport

    normalized = scores.select("source", col("score") / total_score).toDF(
        "locationid", "score"
    )
    return locations.join(normalized, "locationid")


def _aggregate_locations(routes: DataFrame) -> DataFrame:
    stack_expr = "stack(2, source, trips, 0L, target, 0L, trips) AS (locationid, pickups, dropoffs)"
    return (
        routes.selectExpr(stack_expr)
        .groupBy("locationid")
        .agg(*sum_columns("pickups", "dropoffs"))
    )


def _build_transition_edges(routes: DataFrame, locations: DataFrame) -> DataFrame:
    """Build edges with transition probabilities (``chance``), plus zero-probability self-loops.

    The self-loops keep locations with no incoming trips from being dropped in the next iteration.
    """
    transitions = routes.join(locations, col("source") == col("locationid")).selectExpr(
        "source",
        "target",
        "trips / pickups AS chance",
        "CAST(NULL AS BOOLEAN) AS has_trips",
    )
    return transitions.union(
        locations.selectExpr("locationid", "locationid", "0D", "pickups > 0")
    )


def _update_scores(
    edges: DataFrame, scores: DataFrame, teleport: float, damping: float
) -> DataFrame:
    """Run one iteration in a single shuffle, reusing the previous partitioning by location."""
    return (
        edges.join(scores.select("source", "score").hint("shuffle_hash"), "source")
        .groupBy("target")
        .agg(
            (expr("sum(score * chance)") * damping + teleport).alias("score"),
            expr("max(score) FILTER (WHERE source = target) AS previous"),
            expr("max(has_trips) AS has_trips"),
        )
        .withColumnRenamed("target", "source")
    )
