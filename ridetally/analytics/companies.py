"""Operator metrics: market share, revenue, driver pay and shared rides."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, try_divide

from ridetally.functions.numbers import finite_or_zero
from ridetally.functions.text import normalize_code, flag_is_set
from ridetally.operators.cleaning import filter_finite_fare_trips, valid_trips
from ridetally.operators.lookup import PICKUP, with_pickup_labels
from ridetally.operators.totals import fare_totals, share_within, sum_columns
from ridetally.schemas import FARE, MONTH, OPERATOR

# Rider charges in addition to the fare and tip.
EXTRA_CHARGES = ("tolls", "sales_tax", "congestion_surcharge", "airport_fee")


def market_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each operator's trip share, fare share and distinct base count by month and borough.

    Base codes are normalized after pre-aggregation to avoid normalizing them for every trip.
    """
    market_keys = [MONTH, PICKUP.borough]
    labelled = with_pickup_labels(filter_finite_fare_trips(trips), zones)
    base_count = count_distinct(normalize_code("dispatching_base_num"))
    return (
        fare_totals(labelled, [*market_keys, OPERATOR, "dispatching_base_num"])
        .groupBy(*market_keys, OPERATOR)
        .agg(*sum_columns("trip_count", "fare_sum"), base_count.alias("base_count"))
        .select(
            *market_keys,
            OPERATOR,
            "trip_count",
            share_within("trip_count", market_keys).alias("trip_share"),
            share_within("fare_sum", market_keys).alias("fare_share"),
            "base_count",
        )
    )


def revenue_and_pay(trips: DataFrame) -> DataFrame:
    """Sum rider charges and driver pay by month and operator; null or non-finite amounts are 0."""
    tip = finite_or_zero("tips")
    totals = (
        filter_finite_fare_trips(trips)
        .groupBy(MONTH, OPERATOR)
        .agg(
            count("*").alias("trip_count"),
            F.sum(FARE).alias("fare_sum"),
            F.sum(tip).alias("tip_sum"),
            F.sum(finite_or_zero("driver_pay")).alias("pay_sum"),
            F.sum(reduce(add, map(finite_or_zero, EXTRA_CHARGES))).alias("extras_sum"),
            count_if(tip > 0).alias("tipped_count"),
        )
    )
    return totals.select(
        *totals.drop("tipped_count").columns,
        expr("fare_sum + tip_sum + extras_sum").alias("rider_total"),
        try_divide("pay_sum", "fare_sum").alias("pay_ratio"),
        "tipped_count",
    )


def shared_ride_rates(trips: DataFrame) -> DataFrame:
    """Compute shared-ride request counts, match counts and match rate by month and operator."""
    requested = flag_is_set("shared_request_flag")
    matched = flag_is_set("shared_match_flag")
    return (
        valid_trips(trips)
        .groupBy(MONTH, OPERATOR)
        .agg(
            count("*").alias("trip_count"),
            count_if(requested).alias("requested_count"),
            count_if(requested & matched).alias("matched_count"),
            count_if(~requested & matched).alias("unrequested_count"),
        )
        .withColumn("match_rate", try_divide("matched_count", "requested_count"))
    )
