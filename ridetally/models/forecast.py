"""Forecast daily pickups per borough for the coming weeks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    date_diff,
    explode,
    expr,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from ridetally.operators.cleaning import drop_incomplete_rows, valid_trips
from ridetally.operators.lookup import PICKUP, with_pickup_labels
from ridetally.operators.totals import count_trips
from ridetally.schemas import PICKUP_TIME

CUTOFF = date(2022, 10, 1)
DAYS_AHEAD = 28
HALF_LIFE_DAYS = 14

# Prior strength: at this weighted weekday trip count, borough and citywide seasonality weigh equally.
_PRIOR_TRIPS = 500


def forecast_demand(
    trips: DataFrame,
    zones: DataFrame,
    cutoff: date = CUTOFF,
    days_ahead: int = DAYS_AHEAD,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return the ``forecast`` and actual ``trip_count`` per borough and day, starting at ``cutoff``.

    Each weekday's baseline is an exponentially weighted mean of its counts before the cutoff, with
    a half-life of ``half_life_days``. The days with the highest and lowest weighted residuals are
    trimmed so that a one-off outage or festival does not skew the forecast. Low-volume boroughs
    have too few trips to estimate seasonality, so shrink towards the city's, scaled to their level.
    """
    count = col("trip_count")
    weight = col("weight")
    weekday_window = Window.partitionBy(PICKUP.borough, "weekday")
    weighted_count = F.sum(weight * count).over(weekday_window)
    weighted_mean = try_divide(weighted_count, F.sum(weight).over(weekday_window))
    weighted_residual = when(
        weight.isNotNull(), struct(weight * (count - col("mean")), "day")
    )
    is_extreme = col("pull").isin(
        *(agg_fn("pull").over(weekday_window) for agg_fn in (F.min, F.max))
    )
    horizon_df = (
        _build_daily_counts(trips, zones, cutoff, days_ahead)
        .withColumn("weekday", weekday("pickup_date"))
        .withColumn(
            "weight", when(col("day") < 0, F.pow(2.0, col("day") / half_life_days))
        )
        .withColumns({"seen": weighted_count, "mean": weighted_mean})
        .withColumn("pull", weighted_residual)
        .withColumn("weight", when(~is_extreme, weight))
        .withColumn("typical", coalesce(weighted_mean, "mean"))
        .withColumn("level", avg("typical").over(Window.partitionBy(PICKUP.borough)))
        .filter("day >= 0")
    )

    level = col("level")
    baseline = coalesce("typical", level)
    day_window = Window.partitionBy("day")
    city_seasonality = try_divide(
        F.sum(baseline).over(day_window), F.sum(level).over(day_window)
    )
    borough_weight = zeroifnull(col("seen") / (col("seen") + _PRIOR_TRIPS))
    forecast = borough_weight * baseline + (1 - borough_weight) * level * zeroifnull(
        city_seasonality
    )
    return horizon_df.select(
        PICKUP.borough, "pickup_date", "trip_count", forecast.alias("forecast")
    )


def _build_daily_counts(
    trips: DataFrame, zones: DataFrame, cutoff: date, days_ahead: int
) -> DataFrame:
    """Build zero-filled daily counts from each borough's first trip. ``day`` 0 is the cutoff."""
    day_offset = date_diff(to_date(PICKUP_TIME), lit(cutoff))
    timestamped_trips = drop_incomplete_rows(valid_trips(trips), [PICKUP_TIME]).filter(
        day_offset < days_ahead
    )
    borough_window = Window.partitionBy(PICKUP.borough).orderBy("busy_day")
    fill_until = lead("busy_day", default=days_ahead).over(borough_window) - 1
    return (
        count_trips(
            with_pickup_labels(timestamped_trips, zones),
            [PICKUP.borough, day_offset.alias("busy_day")],
        )
        .withColumns(
            {"until": fill_until, "first_day": F.min("busy_day").over(borough_window)}
        )
        .filter("first_day < 0")
        .withColumn("day", explode(sequence("busy_day", "until")))
        .select(
            PICKUP.borough,
            "day",
            date_add(lit(cutoff), "day").alias("pickup_date"),
            expr("IF(day = busy_day, trip_count, 0)").alias("trip_count"),
        )
    )
