"""A stored table with schema evolution: its columns are the union of those of all loaded months."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridetally.schemas import MONTH
from ridetally.sources import filesystem
from ridetally.sources.sinks import PartitionedTable
from ridetally.sources.trips import (
    TRIP_FILE_PATTERN,
    NoTripFilesError,
    month_in_name,
    read_trips,
)


def load_months(
    spark: SparkSession,
    landing_dir: str,
    folder: str,
    months: Collection[str] | None = None,
) -> DataFrame:
    """Load the given months (default: all) from a landing folder and return the full table.

    A month may be a file or a folder of files, and overwrites any previous load of that month. Its
    schema is inferred from its files. New columns are added without a rewrite and read as null in
    the other months. The table is named so that ``folder`` can be used as a data folder.
    """
    path = filesystem.join(folder, "trips.parquet")
    landed_paths = filesystem.list_paths(spark, landing_dir, TRIP_FILE_PATTERN)
    available_months = set(map(month_in_name, landed_paths)) - {None}
    if months is None and not available_months:
        raise NoTripFilesError(f"No month has landed in {landing_dir}")
    requested_months = available_months if months is None else set(months)
    if missing_months := sorted(requested_months - available_months):
        raise NoTripFilesError(
            f"{', '.join(missing_months)} has not landed in {landing_dir}"
        )
    filesystem.make_folder(spark, path)
    if requested_months:
        sources = [
            source
            for source in landed_paths
            if month_in_name(source) in requested_months
        ]
        trips = read_trips(spark, sources, columns=None)
        table = PartitionedTable(spark, path, trips.schema, [MONTH])
        table.replace_where(col(MONTH).isin(*requested_months), trips)
    return read_trips(spark, path, columns=None)
