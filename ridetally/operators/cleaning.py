"""Trip validation rules, filters and rejection reasons."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnotnull, isnull, lit, when

from ridetally.functions.numbers import is_positive_finite
from ridetally.schemas import DROPOFF_ID, DROPOFF_TIME, FARE, PICKUP_ID, PICKUP_TIME

VALID = "valid"


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a predicate matching rows of ``df`` with no null or NaN in any of ``columns``."""
    float_cols = {
        name.lower() for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    conditions = [isnotnull(name) for name in columns]
    conditions += [~isnan(name) for name in columns if name.lower() in float_cols]
    return reduce(and_, conditions, lit(True))


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default).

    ``DataFrame.dropna`` returns the same rows, but its predicate is not pushed down to Parquet.
    """
    return df.filter(is_complete(df, df.columns if columns is None else columns))


def select_complete(df: DataFrame, columns: Sequence[str], condition: str) -> DataFrame:
    """Select ``columns`` from rows with no null or NaN in them that match a SQL ``condition``."""
    return drop_incomplete_rows(df, columns).filter(condition).select(*columns)


def is_valid_trip() -> Column:
    """Check that a trip has both location ids and a positive fare. The result is never null.

    NaN needs an explicit check because Spark orders it above every number.
    """
    has_required_fields = isnotnull(PICKUP_ID) & isnotnull(DROPOFF_ID) & isnotnull(FARE)
    return has_required_fields & (col(FARE) > 0) & ~isnan(FARE)


def trip_outcome() -> Column:
    """Return ``'valid'``, or the first reason the trip fails :func:`is_valid_trip`."""
    fare = col(FARE)
    return (
        when(fare.isNull() | isnan(fare), "missing_fare")
        .when(isnull(PICKUP_ID), "missing_pickup")
        .when(isnull(DROPOFF_ID), "missing_dropoff")
        .when(fare == 0, "zero_fare")
        .when(fare < 0, "negative_fare")
        .otherwise(VALID)
    )


def valid_trips(trips: DataFrame) -> DataFrame:
    """Return the valid trips used in reports. Duplicates are kept."""
    return trips.filter(is_valid_trip())


def filter_invalid_trips(trips: DataFrame) -> DataFrame:
    """Return the rows that :func:`valid_trips` drops, with the rejection reason in ``outcome``."""
    return trips.filter(~is_valid_trip()).withColumn("outcome", trip_outcome())


def filter_finite_fare_trips(trips: DataFrame) -> DataFrame:
    """Return valid trips with a finite fare, for statistics that an infinite fare would distort."""
    return valid_trips(trips).filter(is_positive_finite(FARE))


def filter_positive_duration_trips(trips: DataFrame) -> DataFrame:
    """Return valid trips whose dropoff time is after their pickup time."""
    return valid_trips(trips).filter(col(DROPOFF_TIME) > col(PICKUP_TIME))
