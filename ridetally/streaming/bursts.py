"""Sessionise closely spaced pickups at a location into bursts, such as a crowd leaving a venue."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, sequence, when
from pyspark.sql.streaming import DataStreamWriter

from ridetally.functions.times import (
    timestamp_to_month_number,
    timestamp_to_month,
    format_month_number,
    time_slot,
)
from ridetally.operators.cleaning import drop_incomplete_rows, valid_trips
from ridetally.operators.totals import sum_columns
from ridetally.schemas import (
    DOUBLE,
    FARE,
    LONG,
    PICKUP_ID,
    PICKUP_TIME,
    STRING,
    CORE_TRIP_COLUMNS,
    TIMESTAMP_NTZ,
    schema_of,
)
from ridetally.sources import filesystem
from ridetally.sources.sinks import PartitionedTable, build_partition_filter
from ridetally.streaming.runner import foreach_batch_writer
from ridetally.streaming.upsert import rewrite_partitions
from ridetally.workspace import checkpoint

# Maximum gap between consecutive pickups in the same burst.
MAX_GAP = timedelta(minutes=10)

_BURSTS_SCHEMA = schema_of(
    pulocationid=LONG,
    first_pickup=TIMESTAMP_NTZ,
    last_pickup=TIMESTAMP_NTZ,
    trip_count=LONG,
    fare_sum=DOUBLE,
    month=STRING,
)


def burst_stream(
    trips: DataFrame, folder: str, pause: timedelta = MAX_GAP
) -> DataStreamWriter:
    """Maintain the bursts table. A late-arriving trip may merge two existing bursts.

    The table is partitioned by burst start month and is the only state. Each micro-batch rewrites
    only the partitions that its trips can affect.
    """
    return foreach_batch_writer(
        trips.select(*CORE_TRIP_COLUMNS), folder, partial(_merge_batch, folder, pause)
    )


def read_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder).read().drop("month")


def pickup_spans(trips: DataFrame, pause: timedelta = MAX_GAP) -> DataFrame:
    """Pre-aggregate pickups into one span per location and time bucket of length ``pause``.

    Pickups in one bucket always belong to the same burst, so they can be combined before the
    shuffle. ``session_window`` would send all trips for a hot key, such as an airport, to one task.
    """
    trip_spans = drop_incomplete_rows(valid_trips(trips), [PICKUP_TIME]).select(
        PICKUP_ID,
        col(PICKUP_TIME).alias("first_pickup"),
        col(PICKUP_TIME).alias("last_pickup"),
        lit(1).alias("trip_count"),
        col(FARE).alias("fare_sum"),
    )
    return _aggregate_spans(trip_spans, time_slot("first_pickup", pause))


def merge_spans(spans: DataFrame, pause: timedelta = MAX_GAP) -> DataFrame:
    """Merge each location's spans into bursts if they overlap or are at most ``pause`` apart."""
    window = Window.partitionBy(PICKUP_ID).orderBy("first_pickup")
    previous_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_burst = coalesce(
        col("first_pickup") - previous_end <= lit(pause), lit(False)
    )
    flagged = spans.withColumn("opening", when(~is_same_burst, col("first_pickup")))
    return _aggregate_spans(flagged, F.max("opening").over(window))


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.withColumn("group", group_key)
        .groupBy(PICKUP_ID, "group")
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            *sum_columns("trip_count", "fare_sum"),
        )
        .drop("group")
    )


def _table(spark: SparkSession, folder: str) -> PartitionedTable:
    path = filesystem.join(folder, "pickup_bursts.parquet")
    return PartitionedTable(spark, path, _BURSTS_SCHEMA, ["month"])


def _merge_batch(
    folder: str, pause: timedelta, trips: DataFrame, batch_id: int
) -> None:
    table = _table(trips.sparkSession, folder)
    spans = checkpoint(pickup_spans(trips, pause))

    def merge_updates(existing: DataFrame) -> DataFrame:
        bursts = merge_spans(existing.drop("month").unionByName(spans), pause)
        return bursts.withColumn("month", timestamp_to_month("first_pickup"))

    rewrite_partitions(
        table,
        batch_id,
        _affected_months_filter(table.read(), spans, pause),
        merge_updates,
    )


def _affected_months_filter(
    existing: DataFrame, spans: DataFrame, pause: timedelta
) -> Column:
    """Match months within ``pause`` of a new span, plus the start months of bursts overlapping them."""

    def explode_months(start: Column, end: Column) -> Column:
        return explode(
            sequence(timestamp_to_month_number(start), timestamp_to_month_number(end))
        ).alias("number")

    first = col("first_pickup")
    last = col("last_pickup")
    span_months = spans.select(
        explode_months(first - lit(pause), last + lit(pause))
    ).distinct()
    overlapping = (
        existing.select("month", explode_months(first, last))
        .distinct()
        .join(span_months, "number", "semi")
    )
    affected_months = overlapping.select("month").union(
        span_months.select(format_month_number(col("number")))
    )
    return build_partition_filter(affected_months, "month")
