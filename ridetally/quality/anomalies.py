"""Anomaly detection: fare outliers, monthly fare drift and unusual daily demand."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from ridetally.operators.bands import BAND, Bands, log_band
from ridetally.operators.cleaning import (
    drop_incomplete_rows,
    filter_finite_fare_trips,
    valid_trips,
)
from ridetally.operators.joins import broadcast_if_small
from ridetally.operators.lookup import PICKUP, with_pickup_labels
from ridetally.operators.quantiles import FINE_BANDS, nearest_rank, order_statistics
from ridetally.operators.totals import count_trips
from ridetally.schemas import (
    FARE,
    LONG,
    MONTH,
    PICKUP_TIME,
    ROUTE,
    STRING,
    CORE_TRIP_COLUMNS,
    schema_of,
)
from ridetally.sources.frames import create_small_dataframe
from ridetally.workspace import checkpoint, stage

# A value is anomalous when it is above or below its baseline by this factor.
ANOMALY_FACTOR = 2.0

_MONTH_PAIR_SCHEMA = schema_of(
    source_month=STRING, previous_month=STRING, trip_count=LONG, previous_count=LONG
)


def fare_outliers(trips: DataFrame, factor: float = ANOMALY_FACTOR) -> DataFrame:
    """Return trips whose fare is above or below their route's median by more than ``factor``.

    Exact medians are staged and joined back, which avoids sorting all of a route's trips.
    """
    finite_fare_trips = filter_finite_fare_trips(trips)
    histogram = count_trips(finite_fare_trips, [*ROUTE, FARE])
    medians = order_statistics(
        histogram, ROUTE, FARE, {"median_fare": nearest_rank(50)}
    )
    route_stats = stage(medians.withColumnRenamed("trip_count", "route_trips"))
    fare, median = col(FARE), col("median_fare")
    direction = when(fare > median * factor, "high").when(fare * factor < median, "low")
    return (
        finite_fare_trips.join(broadcast_if_small(route_stats), list(ROUTE))
        .select(
            MONTH,
            *CORE_TRIP_COLUMNS,
            "route_trips",
            "median_fare",
            direction.alias("direction")
        )
        .filter(isnotnull("direction"))
    )


def fare_drift(trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between fares in consecutive monthly files.

    The difference between the two empirical CDFs is a running sum, ordered by fare, of one month's
    share of trips minus the other's. The distance is the maximum absolute value of that sum.
    """
    histogram = checkpoint(
        count_trips(filter_finite_fare_trips(trips), [MONTH, FARE]).toDF(
            "file", FARE, "n"
        )
    )
    pair_keys = _MONTH_PAIR_SCHEMA.names
    bands = Bands(pair_keys)
    band_stats = (
        histogram.join(broadcast_if_small(_explode_month_pairs(histogram)), "file")
        .groupBy(*pair_keys, FARE)
        .agg(F.sum(col("n") / col("signed_size")).alias("step"))
        .withColumn(BAND, log_band(FARE, FINE_BANDS))
        .withColumn("gap", bands.running_sum("step", FARE))
        .groupBy(*bands.columns)
        .agg(
            F.sum("step").alias("step"),
            F.min("gap").alias("low"),
            F.max("gap").alias("high"),
        )
    )
    offset = col("before")
    max_cdf_diff = F.max(
        greatest(F.abs(offset + col("low")), F.abs(offset + col("high")))
    )
    return (
        band_stats.withColumn("before", bands.carried_in("step"))
        .groupBy(*pair_keys)
        .agg(least(max_cdf_diff, lit(1.0)).alias("distance"))
    )


def unusual_demand_days(
    trips: DataFrame,
    zones: DataFrame,
    lookback_weeks: int = 4,
    factor: float = ANOMALY_FACTOR,
) -> DataFrame:
    """Return days when a borough's pickups spiked or dropped against its same-weekday average.

    A day is evaluated only if that weekday had trips in each of the previous ``lookback_weeks``
    weeks. Each daily count is exploded to the later dates that use it as a baseline, so days with
    no data are also detected.
    """
    labelled = with_pickup_labels(
        drop_incomplete_rows(valid_trips(trips), [PICKUP_TIME]), zones
    )
    daily_counts = checkpoint(
        count_trips(labelled, [PICKUP.borough, to_date(PICKUP_TIME).alias("day")])
    )
    last_day = daily_counts.select(F.max("day")).scalar()

    count = col("trip_count")
    expected = col("expected")
    weeks_ahead = col("weeks_ahead")
    anomaly_type = when(count >= expected * factor, "spike").when(
        count * factor <= expected, "drop"
    )
    return (
        daily_counts.withColumn(
            "weeks_ahead", explode(sequence(lit(0), lit(lookback_weeks)))
        )
        .groupBy(PICKUP.borough, date_add("day", weeks_ahead * 7).alias("pickup_date"))
        .agg(
            F.sum(when(weeks_ahead == 0, count).otherwise(0)).alias("trip_count"),
            avg(when(weeks_ahead > 0, count)).alias("expected"),
            count_if(weeks_ahead > 0).alias("weeks_with_trips"),
        )
        .filter(
            (col("weeks_with_trips") == lookback_weeks)
            & (col("pickup_date") <= last_day)
        )
        .select(
            PICKUP.borough, "pickup_date", count, expected, anomaly_type.alias("kind")
        )
        .filter(isnotnull("kind"))
    )


def _explode_month_pairs(histogram: DataFrame) -> DataFrame:
    """Return two rows per pair of consecutive monthly files, one for each ``file``.

    ``signed_size`` is the file's trip count, negated for the earlier month.
    """
    month_counts = sorted(histogram.groupBy("file").sum("n").collect())
    rows = [
        (month, previous_month, count, previous_count, *side)
        for (previous_month, previous_count), (month, count) in pairwise(month_counts)
        for side in ((month, count), (previous_month, -previous_count))
    ]
    schema = schema_of(_MONTH_PAIR_SCHEMA, file=STRING, signed_size=LONG)
    return create_small_dataframe(histogram.sparkSession, rows, schema)
