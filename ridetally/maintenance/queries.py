"""Maintenance jobs that run on a data folder. Reuse the same ``output`` to resume from its state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridetally.maintenance import (
    editions,
    evolving_table,
    incremental_report,
    relabelling,
    trip_table,
    zone_changes,
)
from ridetally.operators.lookup import TRIP_LABEL_COLUMNS, enrich_trips
from ridetally.schemas import DROPOFF_TIME, FARE, MONTH, PICKUP_TIME, ROUTE
from ridetally.sources.folder import DataFolder
from ridetally.workspace import resolve_output_dir


def merge_trip_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update a stored trip table to the latest edition of every month."""
    data = DataFolder(spark, data_dir)
    folder = resolve_output_dir(spark, output, "trip-table")
    trip_table.write_initial_load(data.trips(), folder)
    return trip_table.merge_updates(data.table("trip_updates"), folder)


def diff_trip_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows unchanged, removed and added by each reissued file, per pickup id."""
    data = DataFolder(spark, data_dir)
    return editions.diff_editions(data.trips(), data.table("trip_updates"))


def refresh_report_incrementally(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh both report tables, reading only the incoming months."""
    data = DataFolder(spark, data_dir)
    folder = resolve_output_dir(spark, output, "incremental-report")
    zones = data.zones()
    incremental_report.initialise_report(data.trips(), zones, folder)
    return incremental_report.refresh_report(
        data.table("trip_updates"), zones, folder
    ).stacked()


def upsert_zone_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert renamed, moved, new and retired locations into the stored, cleaned lookup."""
    data = DataFolder(spark, data_dir)
    folder = resolve_output_dir(spark, output, "zone-lookup")
    zone_changes.initialise_lookup(data.zones(), folder)
    zone_changes.apply_changes(data.table("zone_changes"), folder)
    return zone_changes.read_lookup(spark, folder)


def zone_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's labels with their validity periods (SCD Type 2)."""
    data = DataFolder(spark, data_dir)
    return zone_changes.build_label_history(data.zones(), data.table("zone_changes"))


def summary_as_of_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and mean fares by the labels as of pickup time, not the current ones."""
    data = DataFolder(spark, data_dir)
    return zone_changes.summary_as_of_pickup(
        data.trips(), data.zones(), data.table("zone_changes")
    )


def relabel_stored_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill a stored table's labels after backdated zone changes and return the affected trips."""
    data = DataFolder(spark, data_dir)
    table = relabelling.labelled_table(
        spark, resolve_output_dir(spark, output, "labelled-trips")
    )
    zones = data.zones()
    table.load_once(enrich_trips(data.trips(), zones))
    relabelling.relabel_trips(table, zones, data.table("zone_changes"))
    affected_trips = relabelling.find_relabelled_trips(table, zones)
    return affected_trips.select(
        MONTH, PICKUP_TIME, DROPOFF_TIME, *ROUTE, FARE, *TRIP_LABEL_COLUMNS
    )


def load_evolving_months(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Load months from a landing folder into one table, with schema evolution."""
    folder = resolve_output_dir(spark, output, "evolving-table")
    return evolving_table.load_months(spark, data_dir, folder, months or None)
