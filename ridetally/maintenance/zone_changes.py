"""Change tracking for the zone lookup: current labels and point-in-time label history.

For each location, the change with the latest ``effective_at`` takes precedence. Ties go to the
most recently recorded change (highest ``change_id``).
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lead, struct, when

from ridetally.operators.cleaning import valid_trips
from ridetally.operators.joins import broadcast_if_small
from ridetally.operators.lookup import LABEL_COLUMNS, PICKUP, LocationRole, clean_lookup
from ridetally.operators.totals import fare_totals, with_mean_fare
from ridetally.schemas import PICKUP_ID, PICKUP_TIME, ZONE_CHANGES_SCHEMA
from ridetally.sources import filesystem
from ridetally.sources.frames import create_small_dataframe
from ridetally.sources.sinks import write_table

LOOKUP_TABLE = "lookup.parquet"
INVALID_CHANGES_TABLE = "unusable_changes.parquet"

_PRECEDENCE = ("effective_at", "change_id")
_COMMIT_MARKER = "_COMMITTED_"


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the valid changes, with the labels of retirements set to null."""
    labels = {name: when(~_is_retired(), col(name)) for name in LABEL_COLUMNS}
    return changes.filter(_rejection_reason().isNull()).withColumns(labels)


def unusable_changes(changes: DataFrame) -> DataFrame:
    return changes.withColumn("flaw", _rejection_reason()).filter(isnotnull("flaw"))


def build_label_history(zones: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each location's SCD Type 2 label history, with periods ``[valid_from, valid_to)``.

    A null bound is open-ended. The periods of a location never overlap.
    """
    change_log = _lookup_to_changes(zones).unionByName(filter_valid_changes(changes))
    location_window = Window.partitionBy("locationid").orderBy(*_PRECEDENCE)
    periods = change_log.select(
        "locationid",
        *LABEL_COLUMNS,
        "change_id",
        col("effective_at").alias("valid_from"),
        lead("effective_at").over(location_window).alias("valid_to"),
    )
    return periods.filter("(valid_from = valid_to) IS NOT TRUE")


def join_validity_period(
    trips: DataFrame, history: DataFrame, location_col: str, at: str
) -> DataFrame:
    """Left join the location's period containing timestamp ``at``, or its first if ``at`` is null."""
    event_time = col(at)
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    join_condition = (
        (col(location_col) == col("locationid"))
        & (valid_from.isNull() | (valid_from <= event_time))
        & (valid_to.isNull() | event_time.isNull() | (event_time < valid_to))
    )
    return trips.join(broadcast_if_small(history), join_condition, "left")


def label_as_of(
    trips: DataFrame,
    history: DataFrame,
    role: LocationRole = PICKUP,
    at: str = PICKUP_TIME,
) -> DataFrame:
    """Add pickup or dropoff labels as of timestamp ``at``, or the original labels if it is null."""
    labelled = join_validity_period(trips, history, role.location, at)
    return labelled.select(*trips.columns, *LABEL_COLUMNS).toDF(
        *trips.columns, *role.labels
    )


def summary_as_of_pickup(
    trips: DataFrame, zones: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute valid trip counts and mean fares per borough and zone, labelled as of pickup time."""
    labelled = label_as_of(valid_trips(trips), build_label_history(zones, changes))
    return with_mean_fare(fare_totals(labelled, PICKUP.labels))


def initialise_lookup(zones: DataFrame, folder: str) -> None:
    """Store the cleaned lookup as version 0, unless ``folder`` already has a version."""
    if not _versions(zones.sparkSession, folder):
        _commit(_lookup_to_changes(zones), folder, version=0)


def apply_changes(changes: DataFrame, folder: str) -> None:
    """Upsert changes into a new version of the lookup, quarantining invalid changes alongside it.

    A version is visible only once committed, so an interrupted run leaves the previous one current.
    Tombstones and effective times are stored so late-arriving backdated changes cannot undo them.
    """
    spark = changes.sparkSession
    version = _current_version(spark, folder)
    latest_change = F.max(struct(*_PRECEDENCE, *LABEL_COLUMNS, "retired"))
    updated_lookup = (
        _read_version(spark, folder, version)
        .unionByName(filter_valid_changes(changes))
        .groupBy("locationid")
        .agg(latest_change.alias("change"))
        .select("locationid", "change.*")
    )
    write_table(
        unusable_changes(changes),
        version_path(folder, version + 1, INVALID_CHANGES_TABLE),
    )
    _commit(updated_lookup, folder, version + 1)


def read_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Read the active locations, their labels and the id of the change, if any, that set them."""
    lookup = _read_version(spark, folder, _current_version(spark, folder))
    return lookup.filter(~_is_retired()).select(
        "locationid", *LABEL_COLUMNS, "change_id"
    )


def version_path(folder: str, version: int, table: str = LOOKUP_TABLE) -> str:
    return filesystem.join(folder, f"version-{version}", table)


def _is_retired() -> Column:
    return col("retired").eqNullSafe(True)


def _rejection_reason() -> Column:
    return (
        when(isnull("locationid"), "no_location")
        .when(isnull("effective_at"), "no_time")
        .when(~_is_retired() & (isnull("borough") | isnull("zone_name")), "no_labels")
    )


def _lookup_to_changes(zones: DataFrame) -> DataFrame:
    """Convert the cleaned lookup to the change schema, with null timestamps that sort first."""
    empty_changes = create_small_dataframe(zones.sparkSession, [], ZONE_CHANGES_SCHEMA)
    original_labels = clean_lookup(zones).select("locationid", *LABEL_COLUMNS)
    return empty_changes.unionByName(original_labels, allowMissingColumns=True)


def _commit(lookup: DataFrame, folder: str, version: int) -> None:
    write_table(lookup, version_path(folder, version))
    filesystem.touch(
        lookup.sparkSession, filesystem.join(folder, f"{_COMMIT_MARKER}{version}")
    )


def _versions(spark: SparkSession, folder: str) -> list[int]:
    names = filesystem.list_names(spark, folder)
    return [
        int(name[len(_COMMIT_MARKER) :])
        for name in names
        if name.startswith(_COMMIT_MARKER)
    ]


def _current_version(spark: SparkSession, folder: str) -> int:
    versions = _versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"No stored lookup in {folder}")
    return max(versions)


def _read_version(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(ZONE_CHANGES_SCHEMA).parquet(version_path(folder, version))
