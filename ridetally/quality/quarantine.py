"""Quarantine the rows that the report drops, so that every input row is accounted for."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from ridetally.functions.numbers import is_positive_finite
from ridetally.operators.cleaning import (
    VALID,
    filter_invalid_trips,
    trip_outcome,
    valid_trips,
)
from ridetally.operators.lookup import PICKUP, with_pickup_labels
from ridetally.operators.totals import share_within, sum_columns
from ridetally.schemas import FARE, MONTH, PICKUP_ID
from ridetally.sources import filesystem
from ridetally.sources.sinks import write_table

VALID_TABLE = "valid_trips.parquet"
QUARANTINE_TABLE = "quarantine.parquet"


def quarantine_trips(trips: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the valid and quarantine tables in ``output_dir`` and return their row counts.

    Neither write shuffles. The counts per monthly file and outcome come from the written tables.
    """
    valid = write_table(valid_trips(trips), filesystem.join(output_dir, VALID_TABLE))
    invalid = write_table(
        filter_invalid_trips(trips), filesystem.join(output_dir, QUARANTINE_TABLE)
    )
    return (
        valid.withColumn("outcome", lit(VALID))
        .unionByName(invalid)
        .groupBy(MONTH, "outcome")
        .agg(count("*").alias("row_count"))
        .withColumn("share", share_within("row_count", [MONTH]))
    )


def exclusions_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the rows excluded from the report per pickup borough and reason.

    ``share`` is relative to all of the borough's rows and shows whether cleaning affects some
    boroughs disproportionately. ``lost_fares`` sums the valid fares of excluded rows, which were
    dropped only because of a missing id.
    """
    valid_fare = when(is_positive_finite(FARE), col(FARE)).otherwise(0.0)
    location_totals = trips.groupBy(PICKUP_ID, trip_outcome().alias("outcome")).agg(
        count("*").alias("row_count"), F.sum(valid_fare).alias("lost_fares")
    )
    return (
        with_pickup_labels(location_totals, zones)
        .groupBy(PICKUP.borough, "outcome")
        .agg(*sum_columns("row_count", "lost_fares"))
        .withColumn("share", share_within("row_count", [PICKUP.borough]))
        .filter(col("outcome") != VALID)
    )
