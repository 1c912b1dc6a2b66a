"""Entry points that run the data quality checks on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from ridetally.quality import (
    anomalies,
    duplicates,
    file_checks,
    lookup_audit,
    quarantine,
    reconciliation,
)
from ridetally.sources.folder import DataFolder
from ridetally.sources.trips import read_trips
from ridetally.workspace import resolve_output_dir


def quarantine_invalid_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and invalid rows to separate tables, and count each file's rows by outcome."""
    trips = DataFolder(spark, data_dir).trips()
    return quarantine.quarantine_trips(
        trips, resolve_output_dir(spark, output, "quarantine")
    )


def excluded_trips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and fare sum excluded by cleaning, per borough and reason."""
    data = DataFolder(spark, data_dir)
    return quarantine.exclusions_by_borough(data.trips(), data.zones())


def clean_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each lookup row by its cleaning outcome under the default and strict rules."""
    return lookup_audit.classify_lookup_lines(DataFolder(spark, data_dir).zones())


def audit_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ids in use whose lookup entry is missing, incomplete, conflicting or duplicated."""
    data = DataFolder(spark, data_dir)
    return lookup_audit.lookup_coverage(data.trips(), data.zones())


def find_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that are duplicated within or across files."""
    return duplicates.duplicate_trips(DataFolder(spark, data_dir).trips())


def duplicate_overcount_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicates inflate each borough's reported trip count and fare sum."""
    data = DataFolder(spark, data_dir)
    return duplicates.overcount_by_borough(data.trips(), data.zones())


def profile_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, NaN and distinct counts and numeric range per monthly file and column."""
    return file_checks.profile_columns(DataFolder(spark, data_dir).trips())


def late_trips_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each monthly file's rows by pickup month to detect late-arriving trips."""
    return file_checks.count_late_trips(DataFolder(spark, data_dir).trips())


def check_trip_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each file with inconsistent times or distances."""
    return file_checks.count_consistency_failures(DataFolder(spark, data_dir).trips())


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose fare is more than twice or less than half their route's median."""
    return anomalies.fare_outliers(DataFolder(spark, data_dir).trips())


def fare_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in fare distribution between consecutive monthly files."""
    return anomalies.fare_drift(DataFolder(spark, data_dir).trips())


def unusual_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a borough's pickups doubled or halved, including days with no data."""
    data = DataFolder(spark, data_dir)
    return anomalies.unusual_demand_days(data.trips(), data.zones())


def reconcile_landed_rows(
    spark: SparkSession, data_dir: str, stored: str | None = None
) -> DataFrame:
    """Reconcile each month's landed row count with the published count and a stored table."""
    data = DataFolder(spark, data_dir)
    if data.trips_path() == data_dir:
        landed_counts = reconciliation.count_landed_folder_rows(spark, data_dir)
    else:
        landed_counts = reconciliation.count_landed_table_rows(
            data.trips(), data.table("trip_updates")
        )
    stored_trips = read_trips(spark, stored or data.trips_path())
    return reconciliation.reconcile_rows(
        landed_counts, data.table("published_counts"), stored_trips
    )
