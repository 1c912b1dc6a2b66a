"""Trip count and fare sum aggregates that can be rolled up to any coarser grain.

Partial aggregation runs before the shuffle, so skew is not a concern: a location with a third of
all trips shuffles one row per task, like any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from ridetally.operators.cleaning import is_valid_trip, valid_trips
from ridetally.operators.lookup import DROPOFF, PICKUP, add_labels, clean_lookup
from ridetally.schemas import FARE


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def count_trips(trips: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    return trips.groupBy(*keys).agg(count("*").alias("trip_count"))


def fare_totals(trips: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Compute ``trip_count`` and ``fare_sum`` per group. Null keys form their own group."""
    return trips.groupBy(*keys).agg(
        count("*").alias("trip_count"), F.sum(FARE).alias("fare_sum")
    )


def merge_totals(totals: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Roll up the output of :func:`fare_totals` to a coarser grain."""
    return totals.groupBy(*keys).agg(*sum_columns("trip_count", "fare_sum"))


def totals_by_label(
    trips: DataFrame, zones: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute :func:`fare_totals` for valid trips by keys that include borough or zone labels.

    Trips are pre-aggregated by location id before the lookup join, because Spark does not push
    aggregations below joins.
    """
    roles = [role for role in (PICKUP, DROPOFF) if set(role.labels) & set(keys)]
    other_keys = [key for key in keys if not any(key in role.labels for role in roles)]
    location_totals = fare_totals(
        valid_trips(trips), [*other_keys, *(role.location for role in roles)]
    )
    return merge_totals(add_labels(location_totals, clean_lookup(zones), *roles), keys)


def mean_fare() -> Column:
    """Compute the mean fare from the sum and count, which avoids averaging averages."""
    return try_divide("fare_sum", "trip_count")


def with_mean_fare(totals: DataFrame) -> DataFrame:
    """Replace ``fare_sum`` with ``avg_fare`` in the same column position."""
    return totals.withColumn("fare_sum", mean_fare()).withColumnRenamed(
        "fare_sum", "avg_fare"
    )


def share_within(value_column: str, keys: Sequence[str]) -> Column:
    """Return each row's share of its group total.

    Intended for aggregated rows, since the window moves each group to a single task.
    """
    return try_divide(value_column, F.sum(value_column).over(Window.partitionBy(*keys)))


def validity_aggregates() -> list[Column]:
    """Return row count, valid trip count and valid fare sum aggregates for unfiltered rows."""
    is_valid = is_valid_trip()
    return [
        count("*").alias("row_count"),
        count_if(is_valid).alias("valid_count"),
        F.sum(when(is_valid, col(FARE))).alias("fare_sum"),
    ]
