"""Hourly pickup counts and fare totals per borough, updated as late trips arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ridetally.functions.times import hour_start, timestamp_to_month
from ridetally.operators.cleaning import drop_incomplete_rows, valid_trips
from ridetally.operators.joins import join_null_safe
from ridetally.operators.lookup import PICKUP, with_pickup_labels
from ridetally.operators.totals import fare_totals
from ridetally.schemas import (
    DOUBLE,
    LONG,
    PICKUP_TIME,
    STRING,
    TIMESTAMP_NTZ,
    schema_of,
)
from ridetally.sources import filesystem
from ridetally.sources.sinks import PartitionedTable, build_partition_filter
from ridetally.streaming.runner import foreach_batch_writer, snapshot_lookup
from ridetally.streaming.upsert import rewrite_partitions
from ridetally.workspace import checkpoint

_HOURLY_TOTALS_SCHEMA = schema_of(
    pickup_borough=STRING,
    hour_start=TIMESTAMP_NTZ,
    trip_count=LONG,
    fare_sum=DOUBLE,
    month=STRING,
)


def hourly_stream(trips: DataFrame, zones: DataFrame, folder: str) -> DataStreamWriter:
    """Upsert the hourly totals changed by each batch, rewriting only the affected month partitions.

    State grows by 8,760 rows per borough per year, regardless of trip volume.
    """
    zones = snapshot_lookup(zones, folder)
    labelled = with_pickup_labels(
        drop_incomplete_rows(valid_trips(trips), [PICKUP_TIME]), zones
    )
    hourly_totals = fare_totals(
        labelled, [PICKUP.borough, hour_start(PICKUP_TIME).alias("hour_start")]
    )
    return foreach_batch_writer(
        hourly_totals, folder, partial(_upsert, folder), mode="update"
    )


def read_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder).read().drop("month")


def _table(spark: SparkSession, folder: str) -> PartitionedTable:
    path = filesystem.join(folder, "hourly_pickups.parquet")
    return PartitionedTable(spark, path, _HOURLY_TOTALS_SCHEMA, ["month"])


def _upsert(folder: str, hours: DataFrame, batch_id: int) -> None:
    updates = checkpoint(hours.withColumn("month", timestamp_to_month("hour_start")))

    def merge_updates(existing: DataFrame) -> DataFrame:
        unchanged = join_null_safe(
            existing, updates, [PICKUP.borough, "hour_start"], "left_anti"
        )
        return unchanged.unionByName(updates)

    table = _table(hours.sparkSession, folder)
    rewrite_partitions(
        table, batch_id, build_partition_filter(updates, "month"), merge_updates
    )
