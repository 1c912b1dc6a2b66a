"""Checks on each monthly file: column profiles, late-arriving trips and row consistency."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnan,
    lit,
    nanvl,
    struct,
    when,
)
from pyspark.sql.types import DataType, NumericType

from ridetally.functions.times import (
    month_number,
    timestamp_to_month_number,
    format_month_number,
    seconds_between,
)
from ridetally.operators.totals import share_within
from ridetally.schemas import DOUBLE, DROPOFF_TIME, MONTH, PICKUP_TIME
from ridetally.task_sizes import small_groupings
from ridetally.workspace import checkpoint

CLOCK_TOLERANCE_SECONDS = 60
MAX_SPEED_MPH = 100


def profile_columns(trips: DataFrame) -> DataFrame:
    """Compute null, NaN and exact distinct counts and numeric range per monthly file and column.

    Columns of the same type are profiled together, so each is read once and keeps its type.
    Partial aggregation holds all of a task's distinct values, and timestamps have high
    cardinality, so the profile is computed eagerly in small tasks.
    """
    columns_by_type = defaultdict(list)
    for field in trips.drop(MONTH).schema:
        columns_by_type[field.dataType].append(field.name)
    profiles = [
        _profile(trips, columns, data_type)
        for data_type, columns in columns_by_type.items()
    ]
    with small_groupings(trips):
        return checkpoint(reduce(DataFrame.unionByName, profiles))


def count_late_trips(trips: DataFrame) -> DataFrame:
    """Count each file's rows by pickup month and report how many months late they arrived."""
    pickup_month = col("pickup")
    return (
        trips.groupBy(MONTH, timestamp_to_month_number(PICKUP_TIME).alias("pickup"))
        .agg(count("*").alias("row_count"))
        .select(
            MONTH,
            format_month_number(pickup_month).alias("pickup_month"),
            "row_count",
            share_within("row_count", [MONTH]).alias("share"),
            (month_number(MONTH) - pickup_month).alias("months_late"),
        )
    )


def consistency_rules() -> dict[str, Column]:
    """Map each rule to a predicate that is true on violation and null if an input is missing."""
    miles = nanvl("trip_miles", lit(None))
    reported_seconds = col("trip_time")
    elapsed_seconds = seconds_between(PICKUP_TIME, DROPOFF_TIME)
    return {
        "dropoff_not_after_pickup": col(DROPOFF_TIME) <= col(PICKUP_TIME),
        "pickup_before_request": col(PICKUP_TIME) < col("request_datetime"),
        "time_mismatch": F.abs(reported_seconds - elapsed_seconds)
        > CLOCK_TOLERANCE_SECONDS,
        "no_distance": miles <= 0,
        "too_fast": miles * (3600 / MAX_SPEED_MPH) > reported_seconds,
    }


def count_consistency_failures(trips: DataFrame) -> DataFrame:
    """Count the checked and failed rows per monthly file and rule."""
    rule_counts = [
        struct(
            lit(rule).alias("rule"),
            count(is_violated).alias("checked_count"),
            count_if(is_violated).alias("failed_count"),
        )
        for rule, is_violated in consistency_rules().items()
    ]
    file_counts = trips.groupBy(MONTH).agg(array(*rule_counts).alias("tallies"))
    return file_counts.select(MONTH, inline("tallies"))


def _profile(
    trips: DataFrame, columns: Sequence[str], data_type: DataType
) -> DataFrame:
    value, frequency = col("value"), col("count")
    is_nan = isnan(value) if data_type == DOUBLE else lit(False)
    non_nan_value = when(~is_nan, value)
    numeric_value = (
        non_nan_value if isinstance(data_type, NumericType) else lit(None)
    ).cast("double")
    return (
        trips.unpivot(MONTH, list(columns), "column_name", "value")
        .groupBy(MONTH, "column_name", "value")
        .count()
        .groupBy(MONTH, "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency).otherwise(0)).alias("null_count"),
            F.sum(when(is_nan, frequency).otherwise(0)).alias("nan_count"),
            count(non_nan_value).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
