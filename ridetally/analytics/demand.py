"""Trip demand over time. Timestamps are used as recorded, regardless of the source file."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hour, to_date, unix_date, when

from ridetally.operators.bands import BAND, Bands, minute_band
from ridetally.operators.cleaning import (
    drop_incomplete_rows,
    filter_finite_fare_trips,
    filter_positive_duration_trips,
    valid_trips,
)
from ridetally.operators.ends import explode_trip_ends
from ridetally.operators.lookup import PICKUP, with_pickup_labels
from ridetally.operators.totals import (
    fare_totals,
    share_within,
    sum_columns,
    with_mean_fare,
)
from ridetally.schemas import PICKUP_ID, PICKUP_TIME

DAYS_PER_WEEK = 7


def weekly_rhythm(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each borough's pickups, mean fare and trip share by weekday (Monday = 1) and hour."""
    labelled = with_pickup_labels(
        drop_incomplete_rows(valid_trips(trips), [PICKUP_TIME]), zones
    )
    weekday = (F.weekday(PICKUP_TIME) + 1).alias("weekday")
    totals = fare_totals(
        labelled, [PICKUP.borough, weekday, hour(PICKUP_TIME).alias("hour_of_day")]
    )
    return with_mean_fare(totals).withColumn(
        "share", share_within("trip_count", [PICKUP.borough])
    )


def daily_demand(trips: DataFrame) -> DataFrame:
    """Count daily pickups per location, with trailing 7-day averages of trip count and fare.

    The range window covers calendar days, so days without trips count as zero. It runs on
    pre-aggregated data, one row per location and day, regardless of trip volume.
    """
    cleaned = drop_incomplete_rows(filter_finite_fare_trips(trips), [PICKUP_TIME])
    daily_totals = fare_totals(
        cleaned, [PICKUP_ID, to_date(PICKUP_TIME).alias("pickup_date")]
    )
    location_window = Window.partitionBy(PICKUP_ID).orderBy(unix_date("pickup_date"))
    rolling_window = location_window.rangeBetween(1 - DAYS_PER_WEEK, Window.currentRow)
    rolling_count = F.sum("trip_count").over(rolling_window)
    return daily_totals.select(
        PICKUP_ID,
        "pickup_date",
        "trip_count",
        (rolling_count / DAYS_PER_WEEK).alias("week_avg_trips"),
        (F.sum("fare_sum").over(rolling_window) / rolling_count).alias("week_avg_fare"),
    )


def peak_concurrency(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find peak concurrent trips per pickup borough and day, and when the peak was first reached.

    Uses a sweep line (+1 per pickup, -1 per dropoff), so cost is independent of trip duration, even
    across days or years. Events are aggregated in parallel by minute and then by day. Each day's
    peak is then offset by the number of trips still active from previous days.
    """
    net_change = col("pickups") - col("dropoffs")
    event_counts = (
        explode_trip_ends(
            with_pickup_labels(filter_positive_duration_trips(trips), zones),
            PICKUP.borough,
        )
        .groupBy(PICKUP.borough, "time")
        .agg(*sum_columns("pickups", "dropoffs"))
        .withColumns(
            {"change": net_change, "peak": when(col("pickups") > 0, net_change)}
        )
    )
    daily_stats = _merge_periods(
        _merge_periods(event_counts, minute_band("time")), to_date("time")
    )
    return daily_stats.select(
        PICKUP.borough,
        col(BAND).alias("pickup_date"),
        col("pickups").alias("trip_count"),
        (Bands([PICKUP.borough]).carried_in("change") + col("peak")).alias(
            "peak_trips"
        ),
        col("time").alias("peak_at"),
    ).filter("trip_count > 0")


def _merge_periods(periods: DataFrame, bucket: Column) -> DataFrame:
    """Aggregate periods into one row per borough and time ``bucket``.

    ``change`` (net concurrency change) and ``peak`` (maximum concurrency at a pickup) are relative
    to the start of the period, and ``time`` is when the peak is first reached. If a period has no
    pickups, ``peak`` is null and ``time`` is an arbitrary timestamp from that period.
    """
    buckets = Bands([PICKUP.borough])
    first_peak_time = expr("min_by(time, (peak IS NULL, -peak, time)) AS time")
    return (
        periods.withColumn(BAND, bucket)
        .withColumn("peak", buckets.sum_before("change", "time") + col("peak"))
        .groupBy(*buckets.columns)
        .agg(
            *sum_columns("pickups", "change"),
            first_peak_time,
            F.max("peak").alias("peak")
        )
    )
