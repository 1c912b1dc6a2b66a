"""Fare totals, distributions and price index."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    grouping,
    stddev_samp,
    substring,
    try_divide,
    when,
)

from ridetally.functions.numbers import is_positive_finite
from ridetally.operators.cleaning import filter_finite_fare_trips, valid_trips
from ridetally.operators.lookup import PICKUP, with_pickup_labels
from ridetally.operators.quantiles import neighbouring_ranks, order_statistics
from ridetally.operators.totals import count_trips, fare_totals, mean_fare, sum_columns
from ridetally.schemas import FARE, MONTH, PICKUP_ID, ROUTE
from ridetally.workspace import checkpoint

PERCENTILES = {
    "min_fare": 0,
    "p25": 25,
    "p50": 50,
    "p75": 75,
    "p95": 95,
    "p99": 99,
    "max_fare": 100,
}

# The lower bounds of the distance bands, in miles.
DISTANCE_BOUNDS = (0, 1, 2, 5, 10, 20)


def totals_by_level(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips and fares by zone, borough and city; ``level`` is the aggregation level."""
    level = (
        when(grouping(PICKUP.borough) == 1, "city")
        .when(grouping(PICKUP.zone) == 1, "borough")
        .otherwise("zone")
    )
    return (
        with_pickup_labels(fare_totals(valid_trips(trips), [PICKUP_ID]), zones)
        .rollup(*PICKUP.labels)
        .agg(level.alias("level"), *sum_columns("trip_count", "fare_sum"))
        .select(
            "level",
            *PICKUP.labels,
            "trip_count",
            "fare_sum",
            mean_fare().alias("avg_fare"),
        )
    )


def fare_percentiles(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute exact fare percentiles per pickup borough using linear interpolation."""
    keys = [PICKUP.borough]
    positions = {}
    for name, percent in PERCENTILES.items():
        positions[f"{name}_below"], positions[f"{name}_above"] = neighbouring_ranks(
            percent
        )
    histogram = count_trips(
        with_pickup_labels(filter_finite_fare_trips(trips), zones), [*keys, FARE]
    )
    return order_statistics(histogram, keys, FARE, positions).select(
        *keys,
        "trip_count",
        *(
            _interpolate_percentile(name, percent)
            for name, percent in PERCENTILES.items()
        ),
    )


def fares_by_distance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute fare statistics by pickup borough and distance band to control for trip length."""
    miles = when(is_positive_finite("trip_miles"), col("trip_miles"))
    band = when(miles.isNull(), "unknown")
    for lower, upper in pairwise(DISTANCE_BOUNDS):
        band = band.when(miles < upper, f"{lower}-{upper}")
    return (
        with_pickup_labels(filter_finite_fare_trips(trips), zones)
        .groupBy(
            PICKUP.borough, band.otherwise(f"{DISTANCE_BOUNDS[-1]}+").alias("band")
        )
        .agg(
            count("*").alias("trip_count"),
            avg(FARE).alias("avg_fare"),
            stddev_samp(FARE).alias("fare_stddev"),
            try_divide(F.sum(FARE), F.sum(miles)).alias("fare_per_mile"),
        )
    )


def route_fare_index(trips: DataFrame) -> DataFrame:
    """Compute a monthly Paasche price index relative to each route's mean fare in the first year.

    At constant prices, a shift towards longer trips raises the mean fare but not the index.
    """
    totals = checkpoint(fare_totals(filter_finite_fare_trips(trips), [MONTH, *ROUTE]))
    year = substring(MONTH, 1, 4)
    in_base_year = year == totals.select(F.min(year)).scalar()
    trip_count = col("trip_count")
    fare_sum = col("fare_sum")
    base_fare = col("base_fare")

    def sum_over_base_year(amount: Column) -> Column:
        return F.sum(when(col("in_base_year"), amount)).over(Window.partitionBy(*ROUTE))

    matched_fare_sum = F.sum(when(base_fare.isNotNull(), fare_sum))
    return (
        totals.withColumn("in_base_year", in_base_year)
        .withColumn(
            "base_fare", sum_over_base_year(fare_sum) / sum_over_base_year(trip_count)
        )
        .groupBy(MONTH)
        .agg(
            *sum_columns("trip_count"),
            F.sum(when(base_fare.isNotNull(), trip_count).otherwise(0)).alias(
                "matched_count"
            ),
            (100 * try_divide(matched_fare_sum, F.sum(base_fare * trip_count))).alias(
                "fare_index"
            ),
        )
    )


def _interpolate_percentile(name: str, percent: int) -> Column:
    lower = col(f"{name}_below")
    upper = col(f"{name}_above")
    fraction = (col("trip_count") - 1) * percent % 100 / 100
    return (lower + (upper - lower) * fraction).alias(name)
