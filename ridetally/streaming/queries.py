"""Entry points for the streaming jobs that read from a data directory.

Each job processes the available files and returns its result table. Rerunning with the same
``output`` processes only new files. If ``every`` sets a trigger interval, the job runs until stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from ridetally.maintenance.incremental_report import read_totals
from ridetally.operators.lookup import TRIP_LABEL_COLUMNS
from ridetally.schemas import (
    DROPOFF_TIME,
    FARE,
    MONTH,
    OPERATOR,
    PICKUP_TIME,
    ROUTE,
    CORE_TRIP_COLUMNS,
    TRIP_UPDATES_SCHEMA,
    ZONE_CHANGES_SCHEMA,
)
from ridetally.sources.folder import DataFolder
from ridetally.sources.trips import stream_table, stream_trips
from ridetally.streaming import (
    bursts,
    dated_report,
    dedup,
    editions,
    enrich,
    hourly,
    report,
)
from ridetally.streaming.runner import run_streams
from ridetally.workspace import resolve_output_dir


def stream_trip_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the borough summary and top zones tables."""
    source = DataFolder(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "report-stream")
    trips = stream_trips(spark, source.trips_path())
    run_streams(report.report_stream(trips, source.zones(), output_dir), every=every)
    return report.read_current_report(spark, output_dir).stacked()


def stream_report_as_of_pickup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the report from trips and zone changes, using the zone labels as of pickup time."""
    source = DataFolder(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "dated-report-stream")
    trips = stream_trips(spark, source.trips_path())
    zone_changes = stream_table(
        spark, source.table_path("zone_changes"), ZONE_CHANGES_SCHEMA
    )
    writer = dated_report.dated_report_stream(
        trips, zone_changes, source.zones(), output_dir
    )
    run_streams(writer, every=every)
    return report.read_current_report(spark, output_dir).stacked()


def stream_enrich_trips(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append valid trips with zone labels to the enriched table and quarantine all other rows."""
    source = DataFolder(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "enrich-stream")
    trips = stream_trips(spark, source.trips_path())
    run_streams(*enrich.enrich_streams(trips, source.zones(), output_dir), every=every)
    return enrich.read_enriched(spark, output_dir).select(
        MONTH, *CORE_TRIP_COLUMNS, *TRIP_LABEL_COLUMNS
    )


def stream_hourly_pickups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update pickup and fare totals per borough and hour, including arbitrarily late trips."""
    source = DataFolder(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "hourly-stream")
    trips = stream_trips(spark, source.trips_path())
    run_streams(hourly.hourly_stream(trips, source.zones(), output_dir), every=every)
    return hourly.read_hourly_totals(spark, output_dir)


def stream_dedup_trips(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate incoming trips, including duplicates that arrive in later files."""
    source = DataFolder(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "dedup-stream")
    run_streams(
        dedup.dedup_stream(stream_trips(spark, source.trips_path()), output_dir),
        every=every,
    )
    distinct_trips = dedup.read_distinct_trips(spark, output_dir)
    return distinct_trips.select(OPERATOR, PICKUP_TIME, DROPOFF_TIME, *ROUTE, FARE)


def stream_pickup_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a table of pickup bursts (sessions of closely spaced pickups) per location."""
    source = DataFolder(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "burst-stream")
    run_streams(
        bursts.burst_stream(stream_trips(spark, source.trips_path()), output_dir),
        every=every,
    )
    return bursts.read_bursts(spark, output_dir)


def stream_latest_editions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the totals per month and pickup location ID from each month's latest edition."""
    source = DataFolder(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "editions-stream")
    trip_updates = stream_table(
        spark, source.table_path("trip_updates"), TRIP_UPDATES_SCHEMA
    )
    run_streams(editions.editions_stream(trip_updates, output_dir), every=every)
    return read_totals(spark, output_dir)
