"""All-pairs shortest paths by travel time, including location pairs with no direct trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from ridetally.operators.cleaning import valid_trips
from ridetally.operators.joins import broadcast_if_small
from ridetally.operators.quantiles import COARSE_BANDS, nearest_rank, order_statistics
from ridetally.operators.totals import count_trips
from ridetally.schemas import DROPOFF_ID, PICKUP_ID, ROUTE
from ridetally.workspace import StagingTables


def direct_legs(trips: DataFrame) -> DataFrame:
    """Return ``from_id``, ``to_id`` and median ``direct_seconds`` between distinct locations."""
    inter_zone_trips = valid_trips(trips).filter(
        f"trip_time > 0 AND {PICKUP_ID} != {DROPOFF_ID}"
    )
    medians = order_statistics(
        count_trips(inter_zone_trips, [*ROUTE, "trip_time"]),
        ROUTE,
        "trip_time",
        {"median": nearest_rank(50)},
        bands_per_doubling=COARSE_BANDS,
    )
    return medians.select(*ROUTE, "median").toDF("from_id", "to_id", "direct_seconds")


def shortest_paths(legs: DataFrame) -> DataFrame:
    """Compute the minimum ``total_seconds`` per reachable pair, breaking ties by fewest ``legs``.

    Each iteration doubles the maximum path length: a shortest path of more than n legs consists of
    one with exactly n legs followed by another. If none has exactly n legs, no longer one exists.
    Totals are summed and compared as decimals. Totals that overflow 64 bits are returned as null.
    """
    staging = StagingTables(legs.sparkSession)
    total_expr = "CAST(direct_seconds AS DECIMAL(38)) AS total_seconds"
    paths = staging.write(
        legs.selectExpr("from_id", "to_id", total_expr, "1 AS legs", "direct_seconds")
    )
    max_legs = 1
    while not (frontier := paths.filter(col("legs") == max_legs)).isEmpty():
        paths = staging.write(
            paths.unionByName(_extend_paths(frontier, paths), allowMissingColumns=True)
            .groupBy("from_id", "to_id")
            .agg(
                F.min(struct("total_seconds", "legs")).alias("best"),
                F.min("direct_seconds").alias("direct_seconds"),
            )
            .select("from_id", "to_id", "best.*", "direct_seconds")
        )
        max_legs *= 2
    return paths.withColumn("total_seconds", col("total_seconds").try_cast("long"))


def _extend_paths(prefixes: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each prefix with known paths, keeping the minimum time per pair and leg count."""
    suffixes = paths.drop("direct_seconds").toDF(
        "via", "to_id", "more_seconds", "more_legs"
    )
    # The join fans out far beyond its input size, so set the partition count explicitly.
    # Partitioning by origin lets the candidates be aggregated without another shuffle.
    num_partitions = paths.sparkSession.sparkContext.defaultParallelism
    return (
        prefixes.withColumnRenamed("to_id", "via")
        .repartition(num_partitions, "from_id")
        .join(broadcast_if_small(suffixes), "via")
        .filter("from_id != to_id")
        .groupBy("from_id", "to_id", expr("legs + more_legs").alias("legs"))
        .agg(expr("min(total_seconds + more_seconds)").alias("total_seconds"))
    )
