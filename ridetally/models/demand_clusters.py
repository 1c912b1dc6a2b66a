"""Cluster pickup locations by hourly demand profile, e.g. residential, office and nightlife."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, expr, lit, sqrt, zip_with

from ridetally.models.kmeans import fit_centres, nearest_centre
from ridetally.operators.cleaning import drop_incomplete_rows, valid_trips
from ridetally.operators.totals import count_trips, sum_columns
from ridetally.schemas import PICKUP_ID, PICKUP_TIME
from ridetally.workspace import checkpoint

CLUSTERS = 4
# k-means finds only a local optimum, so keep the best of several initialisations.
NUM_STARTS = 24

_HOURS = range(24)


def hourly_profiles(trips: DataFrame) -> DataFrame:
    """Compute each pickup id's ``trip_count`` and ``profile`` (its share of trips in each hour)."""
    timestamped_trips = drop_incomplete_rows(valid_trips(trips), [PICKUP_TIME])
    share_exprs = (
        f"sum(IF(hour = {hour}, trip_count, 0)) / sum(trip_count)" for hour in _HOURS
    )
    return (
        count_trips(timestamped_trips, [PICKUP_ID, F.hour(PICKUP_TIME).alias("hour")])
        .groupBy(PICKUP_ID)
        .agg(
            *sum_columns("trip_count"), array(*map(expr, share_exprs)).alias("profile")
        )
    )


def cluster_locations(
    trips: DataFrame, k: int = CLUSTERS, num_starts: int = NUM_STARTS
) -> DataFrame:
    """Return each pickup id's ``cluster`` (its lowest member id) and ``distance`` to the centroid.

    If there are fewer than ``k`` distinct profiles, each forms its own cluster.
    """
    profiles = checkpoint(hourly_profiles(trips))
    k = min(k, profiles.select("profile").distinct().count())
    if k < 2:
        assignments = profiles.withColumn("prediction", lit(0))
    else:
        centres = fit_centres(profiles, "profile", k, num_starts)
        assignments = profiles.withColumn(
            "prediction", nearest_centre("profile", centres)
        )

    centre = array(*(expr(f"avg(profile[{hour}])") for hour in _HOURS))
    clusters = assignments.groupBy("prediction").agg(
        F.min(PICKUP_ID).alias("cluster"), centre.alias("centre")
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(clusters, "prediction").select(
        PICKUP_ID, "trip_count", "cluster", distance.alias("distance")
    )
