"""Incremental report refresh from stored monthly totals, avoiding a full scan of the trips."""

from pyspark.sql import DataFrame, SparkSession

from ridetally.maintenance.editions import (
    with_first_edition,
    editions_to_apply,
    filter_by_editions,
    filter_by_months,
    get_latest_editions,
)
from ridetally.operators.totals import merge_totals, validity_aggregates
from ridetally.plans.job import OUTPUT_FOLDER, Report, write_report
from ridetally.schemas import DOUBLE, INT, LONG, MONTH, PICKUP_ID, STRING, schema_of
from ridetally.sources import filesystem
from ridetally.sources.sinks import PartitionedTable
from ridetally.workspace import checkpoint

EDITION_TOTALS_SCHEMA = schema_of(
    source_month=STRING,
    pulocationid=LONG,
    edition=INT,
    row_count=LONG,
    trip_count=LONG,
    fare_sum=DOUBLE,
)


def totals_table(spark: SparkSession, folder: str) -> PartitionedTable:
    path = filesystem.join(folder, "monthly_totals.parquet")
    return PartitionedTable(spark, path, EDITION_TOTALS_SCHEMA, [MONTH])


def compute_edition_totals(trips: DataFrame) -> DataFrame:
    """Aggregate row counts, valid trips and their fares by month, pickup id and edition.

    Invalid rows are counted so that an edition with no valid trips is still recorded. The totals
    have no zone labels, so correcting the lookup does not require rescanning trips.
    """
    totals = trips.groupBy(MONTH, PICKUP_ID, "edition").agg(*validity_aggregates())
    return totals.withColumnRenamed("valid_count", "trip_count")


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored totals for the months and pickup ids that have valid trips."""
    return totals_table(spark, folder).read().filter("trip_count > 0").drop("row_count")


def initialise_report(trips: DataFrame, zones: DataFrame, folder: str) -> None:
    """Store the initial load's totals and write the report from them, unless already loaded."""
    totals = compute_edition_totals(with_first_edition(trips)).repartition(MONTH)
    if totals_table(trips.sparkSession, folder).load_once(totals):
        _publish_report(zones, folder)


def refresh_report(updates: DataFrame, zones: DataFrame, folder: str) -> Report:
    """Overwrite the totals of the incoming months and rewrite the report.

    Only ``updates`` is scanned, once. Totals are replaced rather than incremented, so the refresh
    is idempotent and safe to restart.
    """
    table = totals_table(updates.sparkSession, folder)
    totals = checkpoint(compute_edition_totals(updates))
    incoming = get_latest_editions(totals)
    to_apply = editions_to_apply(
        incoming, get_latest_editions(filter_by_months(table.read(), incoming))
    )
    table.replace_partitions(filter_by_editions(totals, to_apply).repartition(MONTH))
    return _publish_report(zones, folder)


def _publish_report(zones: DataFrame, folder: str) -> Report:
    pickup_totals = merge_totals(read_totals(zones.sparkSession, folder), [PICKUP_ID])
    return write_report(pickup_totals, zones, filesystem.join(folder, OUTPUT_FOLDER))
