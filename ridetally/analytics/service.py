"""Wait time and travel time metrics. All quantiles are exact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, isnotnull, lit, when

from ridetally.functions.numbers import is_positive_finite, int_div
from ridetally.functions.text import flag_is_set
from ridetally.functions.times import seconds_between
from ridetally.operators.cleaning import valid_trips
from ridetally.operators.lookup import PICKUP, with_pickup_labels
from ridetally.operators.quantiles import COARSE_BANDS, nearest_rank, order_statistics
from ridetally.operators.totals import count_trips
from ridetally.schemas import PICKUP_TIME, ROUTE
from ridetally.workspace import checkpoint

# Equal-length day parts, starting at midnight.
DAY_PARTS = ("night", "morning", "afternoon", "evening")
SHORT_WAIT_SECONDS = 600


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Compute median duration, p90 duration and mean speed per route and day part."""
    cleaned = valid_trips(trips).filter(
        isnotnull(PICKUP_TIME)
        & (col("trip_time") > 0)
        & is_positive_finite("trip_miles")
    )
    day_part_index = int_div(hour(PICKUP_TIME), 24 // len(DAY_PARTS)).cast("int")
    histogram = cleaned.groupBy(*ROUTE, day_part_index.alias("part"), "trip_time").agg(
        count("*").alias("trip_count"), F.sum("trip_miles").alias("trip_miles")
    )
    duration_stats = order_statistics(
        checkpoint(histogram),
        [*ROUTE, "part"],
        "trip_time",
        positions={"median_seconds": nearest_rank(50), "p90_seconds": nearest_rank(90)},
        totals={
            "miles": col("trip_miles"),
            "seconds": col("trip_time").cast("double") * col("trip_count"),
        },
        bands_per_doubling=COARSE_BANDS,
    )
    return duration_stats.select(
        *ROUTE,
        lit(list(DAY_PARTS))[col("part")].alias("day_part"),
        "trip_count",
        "median_seconds",
        "p90_seconds",
        (3600 * col("miles") / col("seconds")).alias("mph"),
    )


def wait_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute request-to-pickup wait times in seconds, by borough and wheelchair request flag."""
    cleaned = valid_trips(trips).filter(col(PICKUP_TIME) >= col("request_datetime"))
    waits = with_pickup_labels(cleaned, zones).select(
        PICKUP.borough,
        flag_is_set("wav_request_flag").alias("wav_requested"),
        seconds_between("request_datetime", PICKUP_TIME).alias("wait"),
    )
    keys = [PICKUP.borough, "wav_requested"]
    wait_seconds = col("wait")
    trip_count = col("trip_count")
    summary = order_statistics(
        count_trips(waits, [*keys, "wait"]),
        keys,
        "wait",
        positions={"p90_wait": nearest_rank(90)},
        totals={
            "wait_sum": wait_seconds * trip_count,
            "short_waits": when(
                wait_seconds <= SHORT_WAIT_SECONDS, trip_count
            ).otherwise(0),
        },
    )
    return summary.select(
        *keys,
        "trip_count",
        (col("wait_sum") / trip_count).alias("avg_wait"),
        "p90_wait",
        (col("short_waits") / trip_count).alias("within_10_minutes"),
    )
