"""Ingestion queries over the downloads and landed files in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ridetally.ingest import downloads, inspection, manifest
from ridetally.sources.folder import DataFolder
from ridetally.workspace import resolve_output_dir

# Source URLs for the files listed in the ``published_files`` table.
TRIPS_URL = "https://files.trips.example/trip-data"
LOOKUP_URL = "https://files.trips.example/misc/taxi_zone_lookup.csv"


def plan_pending_files(
    spark: SparkSession,
    data_dir: str,
    trips_url: str = TRIPS_URL,
    lookup_url: str = LOOKUP_URL,
    first_month: str = manifest.FIRST_MONTH,
    last_month: str = manifest.LAST_MONTH,
) -> DataFrame:
    """Return the files the next landing run must fetch, based only on the saved listings."""
    data_folder = DataFolder(spark, data_dir)
    publisher = manifest.Publisher(trips_url, lookup_url)
    expected_df = manifest.expected_files(spark, publisher, first_month, last_month)
    published_df = data_folder.table("published_files")
    landed_df = data_folder.table("landed_files")
    return manifest.plan_fetches(expected_df, published_df, landed_df)


def list_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed files the report would read, including unexpected and empty files."""
    return manifest.list_trip_files(DataFolder(spark, data_dir).table("landed_files"))


def parse_lookup_downloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write typed rows for valid lookup downloads and rejection reasons for the rest."""
    responses_df = DataFolder(spark, data_dir).table("lookup_downloads")
    return downloads.validate_downloads(
        responses_df, resolve_output_dir(spark, output, "lookup-downloads")
    )


def refused_lookup_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid lookup downloads with their rejection reasons."""
    return downloads.refused_downloads(
        DataFolder(spark, data_dir).table("lookup_downloads")
    )


def preview_monthly_files(
    spark: SparkSession, data_dir: str, rows: int = inspection.PREVIEW_ROWS
) -> DataFrame:
    """Return the earliest rows of each monthly file."""
    return inspection.preview_months(DataFolder(spark, data_dir).trips(), rows)
