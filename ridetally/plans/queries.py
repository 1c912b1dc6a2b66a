"""Entry points that run the report and its individual steps on a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridetally.operators import lookup
from ridetally.operators.cleaning import select_complete
from ridetally.plans import report, rules
from ridetally.plans.job import Layout, run_report
from ridetally.plans.lookup_columns import summarise_lookup_columns
from ridetally.plans.reconcile import compare_presets
from ridetally.schemas import FARE, MONTH, ROUTE, CORE_TRIP_COLUMNS
from ridetally.sources.folder import DataFolder
from ridetally.workspace import resolve_output_dir


def borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and mean fare per pickup borough, busiest first."""
    data = DataFolder(spark, data_dir)
    return report.borough_summary(data.trips(), data.zones())


def top_zones(
    spark: SparkSession, data_dir: str, k: int = report.TOP_ZONES
) -> DataFrame:
    """Return the top ``k`` pickup zones per borough by trip count, including ties."""
    data = DataFolder(spark, data_dir)
    return report.top_zones(data.trips(), data.zones(), k=k)


def trip_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both report tables using the cleaned lookup, counting every valid trip once."""
    return _run_preset_report(spark, data_dir, output, rules.DEFAULT)


def trip_report_raw_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both report tables using the raw lookup, where duplicate ids cause join fan-out."""
    return _run_preset_report(spark, data_dir, output, rules.RAW_LOOKUP)


def trip_report_by_location(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both report tables using only complete lookup rows, ranking ids rather than names."""
    return _run_preset_report(spark, data_dir, output, rules.BY_LOCATION)


def trip_report_raw_matched(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write both report tables using the raw lookup, excluding null or placeholder labels."""
    return _run_preset_report(spark, data_dir, output, rules.RAW_MATCHED)


def compare_report_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's trip count across the four presets."""
    data = DataFolder(spark, data_dir)
    return compare_presets(data.trips(), data.zones())


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips enriched with their pickup and dropoff borough and zone."""
    data = DataFolder(spark, data_dir)
    enriched = lookup.enrich_trips(data.trips(), data.zones())
    return enriched.select(MONTH, *CORE_TRIP_COLUMNS, *lookup.TRIP_LABEL_COLUMNS)


def filter_trips_by_expression(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (*ROUTE, FARE),
    condition: str = f"{FARE} > 0",
) -> DataFrame:
    """Select ``columns``, keeping rows that have no missing values and match a SQL condition."""
    return select_complete(
        DataFolder(spark, data_dir).trips(columns), columns, condition
    )


def summary_by_lookup_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the trip count and mean fare per value of each extra lookup column."""
    return summarise_lookup_columns(spark, _build_layout(spark, data_dir, output))


def _run_preset_report(
    spark: SparkSession, data_dir: str, output: str | None, preset: rules.ReportRules
) -> DataFrame:
    return run_report(spark, _build_layout(spark, data_dir, output), preset).stacked()


def _build_layout(spark: SparkSession, data_dir: str, output: str | None) -> Layout:
    data = DataFolder(spark, data_dir)
    root = resolve_output_dir(spark, output, "report")
    return Layout.under(root, trips=data.trips_path(), lookup=data.zones_path())
