"""Plausibility bounds on the trip distances and durations used to train models."""

from pyspark.sql import Column
from pyspark.sql.functions import col

MAX_MILES = 100
MAX_SECONDS = 4 * 3600


def has_plausible_miles() -> Column:
    return (col("trip_miles") > 0) & (col("trip_miles") <= MAX_MILES)


def has_plausible_time() -> Column:
    return col("trip_time").between(1, MAX_SECONDS)
