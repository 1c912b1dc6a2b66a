"""Backfill the labels in a stored trip table after backdated zone changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from ridetally.maintenance.rewriting import rewrite_partitions
from ridetally.maintenance.zone_changes import label_as_of, build_label_history
from ridetally.operators.lookup import (
    DROPOFF,
    ENRICHED_TRIPS_SCHEMA,
    TRIP_LABEL_COLUMNS,
    enrich_trips,
)
from ridetally.schemas import DROPOFF_TIME, MONTH
from ridetally.sources import filesystem
from ridetally.sources.sinks import PartitionedTable
from ridetally.workspace import stage


def labelled_table(spark: SparkSession, folder: str) -> PartitionedTable:
    path = filesystem.join(folder, "labelled_trips.parquet")
    return PartitionedTable(spark, path, ENRICHED_TRIPS_SCHEMA, [MONTH])


def relabel_trips(
    table: PartitionedTable, zones: DataFrame, changes: DataFrame
) -> None:
    """Update every stored trip with the labels in effect at its pickup and dropoff times.

    A single scan of ids, timestamps and labels finds the partitions with stale labels, and only
    those are rewritten. Trips are not shuffled. Any partitioning scheme is supported.
    """
    relabel = partial(
        _with_effective_labels, stage(build_label_history(zones, changes))
    )

    def find_mislabelled(rows: DataFrame) -> DataFrame:
        return _filter_changed_labels(relabel(_nest_stored_labels(rows)))

    rewrite_partitions(table, find_mislabelled, relabel)


def find_relabelled_trips(table: PartitionedTable, zones: DataFrame) -> DataFrame:
    """Return the stored trips with any label that differs from the original lookup."""
    changed_trips = _filter_changed_labels(
        enrich_trips(_nest_stored_labels(table.read()), zones)
    )
    return (
        changed_trips.drop(*TRIP_LABEL_COLUMNS).select("*", "stored.*").drop("stored")
    )


def _with_effective_labels(history: DataFrame, rows: DataFrame) -> DataFrame:
    pickup_labelled = label_as_of(rows.drop(*TRIP_LABEL_COLUMNS), history)
    return label_as_of(pickup_labelled, history, DROPOFF, DROPOFF_TIME)


def _nest_stored_labels(rows: DataFrame) -> DataFrame:
    return rows.withColumn("stored", struct(*TRIP_LABEL_COLUMNS)).drop(
        *TRIP_LABEL_COLUMNS
    )


def _filter_changed_labels(rows: DataFrame) -> DataFrame:
    return rows.filter(col("stored") != struct(*TRIP_LABEL_COLUMNS))
