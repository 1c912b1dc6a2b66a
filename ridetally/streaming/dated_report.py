"""Point-in-time trip report, labelled as of each pickup and updated as trips and zone changes arrive.

Trips are aggregated per *span*: the pickups at one location between two of its zone changes. A
backdated change can split a span, so individual pickups are also stored. They are reread only when
that happens, and only for the affected spans.

Both inputs are unioned into one stream with one checkpoint. State tables are partitioned by batch
ID, so a retried batch overwrites the output of its previous attempt.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from ridetally.maintenance.zone_changes import (
    label_as_of,
    build_label_history,
    join_validity_period,
)
from ridetally.operators.cleaning import valid_trips
from ridetally.operators.joins import broadcast_if_small
from ridetally.operators.lookup import PICKUP
from ridetally.operators.totals import merge_totals, sum_columns
from ridetally.plans.job import OUTPUT_FOLDER, publish_totals
from ridetally.schemas import (
    DOUBLE,
    FARE,
    LONG,
    PICKUP_ID,
    PICKUP_TIME,
    TIMESTAMP_NTZ,
    ZONE_CHANGES_SCHEMA,
    schema_of,
)
from ridetally.sources import filesystem
from ridetally.sources.sinks import PartitionedTable
from ridetally.streaming.runner import foreach_batch_writer, snapshot_lookup
from ridetally.workspace import temporary_stage

_SCHEMAS = {
    "changes": ZONE_CHANGES_SCHEMA,
    "pickups": schema_of(
        pulocationid=LONG, pickup_datetime=TIMESTAMP_NTZ, base_passenger_fare=DOUBLE
    ),
    "spans": schema_of(
        pulocationid=LONG,
        earliest=TIMESTAMP_NTZ,
        latest=TIMESTAMP_NTZ,
        trip_count=LONG,
        fare_sum=DOUBLE,
    ),
}


def dated_report_stream(
    trips: DataFrame, changes: DataFrame, zones: DataFrame, folder: str
) -> DataStreamWriter:
    """Rewrite both report tables whenever trips or zone changes arrive, in any order."""
    pickups = valid_trips(trips).select(*_SCHEMAS["pickups"].names)
    events = pickups.unionByName(changes, allowMissingColumns=True)
    return foreach_batch_writer(
        events, folder, partial(_process_batch, snapshot_lookup(zones, folder), folder)
    )


def _table(spark: SparkSession, folder: str, name: str) -> PartitionedTable:
    path = filesystem.join(folder, f"{name}.parquet")
    return PartitionedTable(
        spark, path, schema_of(_SCHEMAS[name], batch_id=LONG), ["batch_id"]
    )


def _process_batch(
    zones: DataFrame, folder: str, batch: DataFrame, batch_id: int
) -> None:
    changes, pickups, spans = (
        _table(zones.sparkSession, folder, name) for name in _SCHEMAS
    )
    batch_col = col("batch_id")
    batch = batch.withColumn("batch_id", lit(batch_id))
    changes.replace_partitions(batch.filter(isnull(PICKUP_ID)))
    pickups.replace_partitions(batch.filter(isnotnull(PICKUP_ID)))
    with temporary_stage(
        build_label_history(zones, changes.read().drop("batch_id"))
    ) as history:
        previous = spans.read().filter(batch_col == batch_id - 1).drop("batch_id")
        adjusted = _split_changed_spans(
            previous, history, pickups.read().filter(batch_col < batch_id)
        )
        merged = _merge_spans_by_period(
            adjusted.union(
                _pickups_to_spans(pickups.read().filter(batch_col == batch_id))
            ),
            history,
        )
        spans.replace_partitions(merged.withColumn("batch_id", lit(batch_id)))
        labelled = label_as_of(
            spans.read().filter(batch_col == batch_id), history, at="earliest"
        )
        publish_totals(
            merge_totals(labelled, PICKUP.labels),
            filesystem.join(folder, OUTPUT_FOLDER),
        )


def _pickups_to_spans(pickups: DataFrame) -> DataFrame:
    trip_spans = pickups.select(
        PICKUP_ID, PICKUP_TIME, PICKUP_TIME, lit(1).cast("long"), FARE
    )
    return trip_spans.toDF(*_SCHEMAS["spans"].names)


def _split_changed_spans(
    spans: DataFrame, history: DataFrame, pickups: DataFrame
) -> DataFrame:
    """Split spans that contain a zone change into one span per pickup, leaving the rest unchanged."""
    contains_change = expr(
        f"locationid = {PICKUP_ID} AND earliest < valid_from AND valid_from <= latest"
    )
    changed_spans = spans.join(broadcast_if_small(history), contains_change, "semi")
    start, end = changed_spans.agg(
        F.min("earliest").cast("string"), F.max("latest").cast("string")
    ).first()
    if start is None:
        return spans
    # Trips arrive roughly in time order, so this range filter lets the scan skip most files.
    candidate_pickups = pickups.filter(col(PICKUP_TIME).between(start, end))
    in_span = expr(
        f"{PICKUP_ID} = cut_id AND {PICKUP_TIME} BETWEEN earliest AND latest"
    )
    bounds = broadcast_if_small(changed_spans.withColumnRenamed(PICKUP_ID, "cut_id"))
    unchanged_spans = spans.join(broadcast_if_small(history), contains_change, "anti")
    return unchanged_spans.union(
        _pickups_to_spans(candidate_pickups.join(bounds, in_span, "semi"))
    )


def _merge_spans_by_period(spans: DataFrame, history: DataFrame) -> DataFrame:
    """Merge spans by location and validity period, grouping null pickup times separately."""
    return (
        join_validity_period(spans, history, PICKUP_ID, "earliest")
        .groupBy(PICKUP_ID, "valid_from", isnull("earliest"))
        .agg(
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
            *sum_columns("trip_count", "fare_sum"),
        )
        .select(*spans.columns)
    )
