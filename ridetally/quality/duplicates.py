"""Detect duplicate trips and measure their effect on the report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide, when

from ridetally.operators.cleaning import valid_trips
from ridetally.operators.identity import TRIP_HASH, with_trip_hash
from ridetally.operators.lookup import PICKUP, with_pickup_labels
from ridetally.operators.sieve import filter_bloom_matches
from ridetally.operators.totals import fare_totals, merge_totals, sum_columns
from ridetally.schemas import FARE, MONTH, PICKUP_ID, TRIP_COLUMNS, CORE_TRIP_COLUMNS
from ridetally.workspace import stage


def duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per duplicated trip, with its number of ``copies`` and source month range.

    Duplicates are rare, so the first pass shuffles only hashes to find candidates. A fixed-size
    Bloom filter selects the candidate rows without a shuffle, and only those are compared column
    by column.
    """
    hashed = with_trip_hash(trips)
    duplicate_hashes = stage(
        hashed.groupBy(TRIP_HASH).count().filter("count > 1").select(TRIP_HASH)
    )
    return _count_copies(filter_bloom_matches(hashed, duplicate_hashes, TRIP_HASH))


def overcount_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Measure how much duplicates inflate each borough's reported trip count and fare sum.

    The overall totals are computed in the same pass that finds the duplicate hashes.
    """
    hashed = with_trip_hash(valid_trips(trips))
    duplicate_hash = when(col("trip_count") > 1, col(TRIP_HASH)).alias(TRIP_HASH)
    hash_totals = fare_totals(hashed, [TRIP_HASH, PICKUP_ID])
    totals = stage(merge_totals(hash_totals, [PICKUP_ID, duplicate_hash]))
    extra_copies = col("copies") - 1
    overcounts = (
        _count_copies(
            filter_bloom_matches(hashed, totals.filter(isnotnull(TRIP_HASH)), TRIP_HASH)
        )
        .groupBy(PICKUP_ID)
        .agg(
            F.sum(extra_copies).alias("extra_trips"),
            F.sum(extra_copies * col(FARE)).alias("extra_fares"),
        )
    )
    combined = totals.drop(TRIP_HASH).unionByName(overcounts, allowMissingColumns=True)
    return (
        with_pickup_labels(combined.fillna(0), zones)
        .groupBy(PICKUP.borough)
        .agg(*sum_columns("trip_count", "fare_sum", "extra_trips", "extra_fares"))
        .withColumn("extra_share", try_divide("extra_trips", "trip_count"))
    )


def _count_copies(candidates: DataFrame) -> DataFrame:
    """Count the copies of each duplicated trip, with partial aggregation before the shuffle."""
    return (
        candidates.groupBy(MONTH, *TRIP_COLUMNS)
        .count()
        .groupBy(*TRIP_COLUMNS)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("file_count"),
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
        )
        .filter("copies > 1")
        .select(*CORE_TRIP_COLUMNS, "copies", "file_count", "first_month", "last_month")
    )
