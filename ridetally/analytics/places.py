"""Pickup and dropoff location metrics. All window functions run on pre-aggregated data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, hour, sort_array, when

from ridetally.operators.cleaning import drop_incomplete_rows, valid_trips
from ridetally.operators.ends import explode_trip_ends
from ridetally.operators.lookup import (
    DROPOFF,
    PICKUP,
    TRIP_LABEL_COLUMNS,
    with_pickup_labels,
)
from ridetally.operators.ranking import rank_within, top_with_ties
from ridetally.operators.totals import (
    fare_totals,
    share_within,
    sum_columns,
    totals_by_label,
    with_mean_fare,
)
from ridetally.plans.report import TOP_ZONES
from ridetally.schemas import PICKUP_ID


def location_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute totals per pickup location, with its rank and trip share within the borough.

    ``cumulative_share`` includes all locations with at least as many trips, so ties share a value.
    """
    totals = with_pickup_labels(fare_totals(valid_trips(trips), [PICKUP_ID]), zones)
    borough_window = Window.partitionBy(PICKUP.borough)
    cumulative_count = F.sum("trip_count").over(
        borough_window.orderBy(desc("trip_count"))
    )
    return rank_within(totals, [PICKUP.borough]).select(
        *PICKUP,
        "trip_count",
        "fare_sum",
        "rank",
        share_within("trip_count", [PICKUP.borough]).alias("share"),
        (cumulative_count / F.sum("trip_count").over(borough_window)).alias(
            "cumulative_share"
        ),
    )


def top_dropoff_zones(
    trips: DataFrame, zones: DataFrame, k: int = TOP_ZONES
) -> DataFrame:
    """Return each borough's top ``k`` dropoff zones by trips, including ties, with mean fare."""
    totals = totals_by_label(trips, zones, DROPOFF.labels)
    return top_with_ties(with_mean_fare(totals), [DROPOFF.borough], k)


def top_destinations(
    trips: DataFrame, zones: DataFrame, k: int = TOP_ZONES
) -> DataFrame:
    """Return each pickup zone's top ``k`` destination zones by trip count, including ties."""
    totals = totals_by_label(trips, zones, TRIP_LABEL_COLUMNS)
    return top_with_ties(with_mean_fare(totals), PICKUP.labels, k)


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trips, mean fare and reverse-direction trips per origin-destination borough pair.

    A window partitioned by the unordered pair covers both directions, which avoids a self-join.
    """
    origin = col(PICKUP.borough)
    destination = col(DROPOFF.borough)
    trip_count = col("trip_count")
    pair_total = F.sum(trip_count).over(
        Window.partitionBy(sort_array(array(origin, destination)))
    )
    return_count = when(origin.eqNullSafe(destination), trip_count).otherwise(
        pair_total - trip_count
    )
    flows = with_mean_fare(
        totals_by_label(trips, zones, [PICKUP.borough, DROPOFF.borough])
    )
    return flows.withColumns(
        {
            "share": share_within("trip_count", [PICKUP.borough]),
            "return_count": return_count,
        }
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Compute net vehicle inflow (dropoffs minus pickups) per location and hour of day."""
    return (
        drop_incomplete_rows(explode_trip_ends(valid_trips(trips)), ["time"])
        .groupBy("locationid", hour("time").alias("hour_of_day"))
        .agg(*sum_columns("pickups", "dropoffs"))
        .withColumn("net_flow", col("dropoffs") - col("pickups"))
    )
