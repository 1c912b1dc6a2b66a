"""Potential vehicle trips saved by pairing rides with the same route and similar pickup times."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, when

from ridetally.functions.numbers import int_div
from ridetally.functions.times import time_slot
from ridetally.operators.cleaning import drop_incomplete_rows, valid_trips
from ridetally.operators.totals import sum_columns
from ridetally.schemas import PICKUP_TIME, ROUTE, TRIP_COLUMNS

GAP_MINUTES = 5


def pooling_potential(trips: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Count distinct valid trips, poolable trips and the maximum number of pairs per route.

    Pickups are sessionized: consecutive pickups at most ``gap_minutes`` apart share a session
    (``chain``). Pairs cannot span sessions, and pairing adjacent trips leaves at most one unmatched
    per session, so only session sizes matter. Pickups in the same ``gap_minutes``-wide time bucket
    always share a session, so trips are pre-aggregated by bucket. The number of rows sorted per
    route is therefore bounded by the time range rather than by trip volume.
    """
    if gap_minutes < 1:
        raise ValueError("The gap must be a minute or more.")
    gap = timedelta(minutes=gap_minutes)
    session_size = col("trip_count")
    route_window = Window.partitionBy(*ROUTE).orderBy("slot")
    return (
        drop_incomplete_rows(valid_trips(trips), [PICKUP_TIME])
        .select(*TRIP_COLUMNS)
        .distinct()
        .groupBy(*ROUTE, time_slot(PICKUP_TIME, gap).alias("slot"))
        .agg(
            count("*").alias("trip_count"),
            F.min(PICKUP_TIME).alias("earliest"),
            F.max(PICKUP_TIME).alias("latest"),
        )
        .withColumn(
            "after_pause", col("earliest") - lag("latest").over(route_window) > lit(gap)
        )
        .withColumn("chain", count_if("after_pause").over(route_window))
        .groupBy(*ROUTE, "chain")
        .agg(*sum_columns("trip_count"))
        .groupBy(*ROUTE)
        .agg(
            *sum_columns("trip_count"),
            F.sum(when(session_size > 1, session_size).otherwise(0)).alias(
                "poolable_count"
            ),
            F.sum(int_div(session_size, 2)).alias("pair_count"),
        )
    )
