"""Deduplicate streaming trips, however late the duplicates arrive.

``dropDuplicates`` without a watermark would keep every trip in the state store, effectively copying
the table. Instead, each batch is checked against the target table: duplicates share the same pickup
month partition and the same value in the hash column.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from ridetally.maintenance.pickup_months import (
    PICKUP_MONTH,
    is_on_time,
    with_pickup_month,
)
from ridetally.operators.identity import TRIP_HASH, with_trip_hash
from ridetally.operators.joins import join_null_safe
from ridetally.operators.sieve import flag_bloom_matches, filter_bloom_matches
from ridetally.operators.totals import sum_columns
from ridetally.schemas import LONG, MONTH, STRING, TRIP_COLUMNS, TRIPS_SCHEMA, schema_of
from ridetally.sources import filesystem
from ridetally.sources.sinks import PartitionedTable, build_partition_filter
from ridetally.streaming.runner import foreach_batch_writer
from ridetally.workspace import temporary_stage

_STORED_TRIPS_SCHEMA = schema_of(
    TRIPS_SCHEMA, trip_hash=LONG, pickup_month=STRING, batch_id=LONG
)
_SIGNATURE_COLUMNS = (TRIP_HASH, PICKUP_MONTH)


def dedup_stream(trips: DataFrame, folder: str) -> DataStreamWriter:
    """Append trips not already in the table, including invalid ones, with all their columns."""
    return foreach_batch_writer(trips, folder, partial(_append_new_trips, folder))


def read_distinct_trips(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder).read().select(*TRIPS_SCHEMA.names)


def _table(spark: SparkSession, folder: str) -> PartitionedTable:
    path = filesystem.join(folder, "distinct_trips.parquet")
    return PartitionedTable(
        spark, path, _STORED_TRIPS_SCHEMA, [PICKUP_MONTH, "batch_id"]
    )


def _append_new_trips(folder: str, batch: DataFrame, batch_id: int) -> None:
    """Append the batch's new trips. A retry ignores and overwrites its previous attempt's output."""
    table = _table(batch.sparkSession, folder)
    existing = table.read().filter(col("batch_id") < batch_id)
    incoming = _with_signature(batch)
    with temporary_stage(incoming.select(*_SIGNATURE_COLUMNS)) as signatures:
        with temporary_stage(
            _find_duplicate_candidates(signatures, existing)
        ) as candidates:
            new_trips = _deduplicate_batch(incoming, candidates, existing)
            table.replace_partitions(new_trips.withColumn("batch_id", lit(batch_id)))


def _with_signature(trips: DataFrame) -> DataFrame:
    return with_pickup_month(with_trip_hash(trips))


def _find_duplicate_candidates(signatures: DataFrame, existing: DataFrame) -> DataFrame:
    """Find signatures repeated in the batch or already stored, reading only stored trips' hashes."""
    existing_in_months = existing.filter(
        build_partition_filter(signatures, PICKUP_MONTH)
    )
    return (
        signatures.selectExpr(*_SIGNATURE_COLUMNS, "1 AS arrived", "0 AS stored")
        .union(existing_in_months.selectExpr(*_SIGNATURE_COLUMNS, "0", "1"))
        .groupBy(*_SIGNATURE_COLUMNS)
        .agg(*sum_columns("arrived", "stored"))
        .filter("arrived > 0 AND arrived + stored > 1")
    )


def _deduplicate_batch(
    incoming: DataFrame, candidates: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the distinct trips in ``incoming`` that are not in ``existing``, partitioned for writing.

    Most rows have a unique hash and skip the shuffle, regardless of the number of candidates.
    Duplicate candidates are compared column by column. The few rows outside their source file's
    month take the same path, where they are rebalanced to avoid small files.
    """
    flagged = flag_bloom_matches(incoming, candidates, TRIP_HASH, "suspect")
    can_skip_shuffle = ~col("suspect") & is_on_time()

    grouped = flagged.filter(~can_skip_shuffle).groupBy(*TRIP_COLUMNS)
    deduplicated = _with_signature(grouped.agg(F.min(MONTH).alias(MONTH)))
    existing_in_months = existing.filter(
        build_partition_filter(candidates.filter("stored > 0"), PICKUP_MONTH)
    )
    existing_matches = filter_bloom_matches(existing_in_months, candidates, TRIP_HASH)
    unmatched = join_null_safe(
        deduplicated, existing_matches, [TRIP_HASH, *TRIP_COLUMNS], "left_anti"
    )
    passthrough = flagged.filter(can_skip_shuffle).drop("suspect")
    return passthrough.unionByName(unmatched.hint("rebalance", PICKUP_MONTH))
