"""Minimum number of vehicle tours needed to cover each operator's daily trips.

A vehicle waits at its dropoff location for a limited time, and a pickup with no available vehicle
starts a new tour. The tour count is therefore the number of unmatched pickups in a maximum
bipartite matching of dropoffs to pickups, which can be solved independently per location.

By Hall's theorem, this equals the maximum *shortage* (deficiency) over all sets of time intervals:
the pickups in the intervals minus the vehicles available at any point in them. Intervals closer
than the maximum wait are best merged, so a slot of that duration overlaps at most one interval.
Prefix sums give the optimal interval start and end within each slot. Events are aggregated by
minute and then by slot, and the day's few slots are combined by dynamic programming. This avoids
a self-join on trips, and tasks only process a location's full day at minute granularity.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
    when,
)

from ridetally.functions.times import time_slot
from ridetally.operators.bands import BAND, Bands, minute_band
from ridetally.operators.cleaning import filter_positive_duration_trips
from ridetally.operators.totals import sum_columns
from ridetally.schemas import DROPOFF_ID, DROPOFF_TIME, OPERATOR, PICKUP_ID, PICKUP_TIME

MAX_WAIT = timedelta(minutes=30)

_DAY_KEYS = (OPERATOR, "pickup_date")
_LOCATION_DAY_KEYS = (*_DAY_KEYS, "locationid")
_EVENT_TYPES = ("pickups", "arrivals", "last_chances")


def minimum_tours(trips: DataFrame, max_wait: timedelta = MAX_WAIT) -> DataFrame:
    """Compute ``trip_count`` and the minimum ``tour_count`` per operator and pickup date."""
    if max_wait <= timedelta(0) or max_wait % timedelta(minutes=1):
        raise ValueError(
            f"The longest wait must be a whole number of minutes: {max_wait}"
        )
    minutes = _merge_periods(
        _build_event_periods(filter_positive_duration_trips(trips), max_wait),
        minute_band("time"),
    )
    slots = _merge_periods(
        minutes.repartition(*_LOCATION_DAY_KEYS), time_slot("time", max_wait)
    )
    # The vehicles waiting at the start of a slot are exactly those whose wait expires within it.
    opening_gain = col("best_delay") - col("last_chances")
    summary = struct(BAND, opening_gain.alias("opening"), "closing", "through")
    return (
        slots.filter("pickups > 0")
        .groupBy(*_LOCATION_DAY_KEYS)
        .agg(
            *sum_columns("pickups"),
            _max_shortage(sort_array(collect_list(summary))).alias("shortage"),
        )
        .groupBy(*_DAY_KEYS)
        .agg(
            F.sum("pickups").alias("trip_count"), F.sum("shortage").alias("tour_count")
        )
    )


def _build_event_periods(trips: DataFrame, max_wait: timedelta) -> DataFrame:
    """Aggregate pickup, arrival and wait expiry events into periods by location and timestamp."""

    def build_event(event_type: str, location_col: str, timestamp: Column) -> Column:
        indicators = (lit(int(name == event_type)).alias(name) for name in _EVENT_TYPES)
        return struct(
            col(location_col).alias("locationid"), timestamp.alias("time"), *indicators
        )

    events = array(
        build_event("pickups", PICKUP_ID, col(PICKUP_TIME)),
        build_event("arrivals", DROPOFF_ID, col(DROPOFF_TIME)),
        build_event("last_chances", DROPOFF_ID, col(DROPOFF_TIME) + lit(max_wait)),
    )
    net_demand = col("pickups") - col("arrivals")
    # Starting an interval later excludes both earlier pickups and vehicles whose wait has expired.
    delay_gain = col("last_chances") - col("pickups")
    return (
        trips.select(
            OPERATOR, to_date(PICKUP_TIME).alias("pickup_date"), inline(events)
        )
        .groupBy(*_LOCATION_DAY_KEYS, "time")
        .agg(*sum_columns(*_EVENT_TYPES))
        .withColumns(
            {
                "through": net_demand,
                "closing": net_demand,
                "delay": delay_gain,
                "best_delay": lit(0),
            }
        )
    )


def _merge_periods(periods: DataFrame, band: Column) -> DataFrame:
    """Merge each location's periods into one per ``band``.

    For an interval already open at the start of a period, ``through`` is the shortage gained by
    spanning the period and ``closing`` is the maximum gain from ending within it. ``delay`` is the
    gain from opening at the period's end instead of its start, and ``best_delay`` is the gain from
    opening at the optimal point.
    """
    bands = Bands(_LOCATION_DAY_KEYS)
    cumulative_gains = {
        "closing": bands.sum_before("through", "time") + col("closing"),
        "best_delay": bands.sum_before("delay", "time") + col("best_delay"),
    }
    return (
        periods.withColumn(BAND, band)
        .withColumns(cumulative_gains)
        .groupBy(*bands.columns)
        .agg(
            *sum_columns("pickups", "last_chances", "through", "delay"),
            *(F.max(name).alias(name) for name in ("closing", "best_delay", "time")),
        )
    )


def _max_shortage(slots: Column) -> Column:
    """Compute the maximum shortage over a day's slots, which must be sorted by time.

    ``best`` is the running maximum, and ``open`` is the maximum with the last interval still open.
    Spanning a slot with no pickups never increases the shortage. If a slot's optimal start falls
    after its optimal end, their gains sum to at most zero and do not affect the result.
    """

    def build_state(band: Column, best_open: Column, best: Column) -> Column:
        return struct(band.alias(BAND), best_open.alias("open"), best.alias("best"))

    def update_state(acc: Column, slot: Column) -> Column:
        carried_shortage = when(slot[BAND] == acc[BAND] + 1, acc["open"])
        start_shortage = greatest(carried_shortage, acc["best"] + slot["opening"])
        best = greatest(acc["best"], start_shortage + slot["closing"])
        return build_state(slot[BAND], start_shortage + slot["through"], best)

    null_long = lit(None).cast("long")
    return aggregate(
        slots, build_state(null_long, null_long, lit(0).cast("long")), update_state
    )["best"]
