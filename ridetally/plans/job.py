"""Batch job that reads the input files and writes the report as two Parquet tables."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ridetally.operators.lookup import PICKUP
from ridetally.plans import report
from ridetally.plans.rules import DEFAULT, ReportRules
from ridetally.schemas import DOUBLE, FARE, LONG, ROUTE, STRING, schema_of
from ridetally.sources import filesystem
from ridetally.sources.sinks import read_table_or_empty, write_table
from ridetally.sources.trips import TRIP_FILE_PATTERN, read_trips
from ridetally.sources.zones import LOOKUP_FILE_NAME, read_zones
from ridetally.workspace import checkpoint

logger = logging.getLogger(__name__)

# Downstream consumers depend on these folder and table names.
OUTPUT_FOLDER = "processed"
SUMMARY_TABLE = "agg_per_borough"
RANKING_TABLE = "ranked_zones"


@dataclass(frozen=True)
class Layout:
    """Input and output paths for the job, either local or on any filesystem Spark supports."""

    trips: str
    lookup: str
    output: str
    pattern: str = TRIP_FILE_PATTERN

    @classmethod
    def under(
        cls,
        root: str,
        trips: str | None = None,
        lookup: str | None = None,
        output: str | None = None,
        pattern: str = TRIP_FILE_PATTERN,
    ) -> "Layout":
        """Build a layout that defaults to inputs in ``root`` and output in ``root/processed``."""
        return cls(
            trips or root,
            lookup or filesystem.join(root, LOOKUP_FILE_NAME),
            output or filesystem.join(root, OUTPUT_FOLDER),
            pattern,
        )


class Report(NamedTuple):
    summary: DataFrame
    top_zones: DataFrame

    def stacked(self) -> DataFrame:
        """Union both tables, with ``result`` naming the source. Missing columns are null."""
        summary = self.summary.withColumn("result", lit("summary"))
        ranking = self.top_zones.withColumn("result", lit("top_zones"))
        base_columns = [name for name in self.top_zones.columns if name != "rank"]
        combined = summary.unionByName(ranking, allowMissingColumns=True)
        return combined.select("result", *base_columns, "avg_fare", "rank")


def run_report(
    spark: SparkSession,
    layout: Layout,
    rules: ReportRules = DEFAULT,
    k: int = report.TOP_ZONES,
) -> Report:
    """Read the trips and lookup, overwrite both report tables, and return the written tables.

    The trips are scanned once. The caller owns the Spark session, so it is not stopped.
    """
    trips = read_trips(spark, layout.trips, layout.pattern, columns=[*ROUTE, FARE])
    zones = read_zones(spark, layout.lookup)
    return write_report(
        report.pickup_totals(trips, zones, rules), zones, layout.output, rules, k
    )


def write_report(
    location_totals: DataFrame,
    zones: DataFrame,
    output_dir: str,
    rules: ReportRules = DEFAULT,
    k: int = report.TOP_ZONES,
) -> Report:
    """Overwrite both tables in ``output_dir`` using totals per pickup id.

    The totals are materialized before either table is written, so a failed scan leaves the
    previous report intact.
    """
    rules = rules.for_lookup(zones)
    return publish_totals(
        report.zone_totals(location_totals, zones, rules), output_dir, rules, k
    )


def publish_totals(
    totals: DataFrame,
    output_dir: str,
    rules: ReportRules = DEFAULT,
    k: int = report.TOP_ZONES,
) -> Report:
    """Overwrite both tables in ``output_dir`` using totals that are already labelled."""
    totals = checkpoint(totals)
    summary = report.summarise_boroughs(totals, rules)
    ranking = report.rank_zones(totals, rules, k)
    summary_path, ranking_path = report_paths(output_dir, rules)
    written = Report(
        write_table(summary, summary_path, report.summary_order(), rules.single_file),
        write_table(
            ranking, ranking_path, report.ranking_order(rules), rules.single_file
        ),
    )
    logger.info("Wrote %s and %s", summary_path, ranking_path)
    return written


def read_report(
    spark: SparkSession, output_dir: str, rules: ReportRules = DEFAULT
) -> Report:
    """Read the two tables that :func:`write_report` wrote to ``output_dir``."""
    key_types = {
        key: LONG if key == PICKUP.location else STRING for key in rules.ranking_keys
    }
    summary_schema = schema_of(pickup_borough=STRING, trip_count=LONG, avg_fare=DOUBLE)
    ranking_schema = schema_of(**key_types, trip_count=LONG, rank=LONG)
    summary_path, ranking_path = report_paths(output_dir, rules)
    return Report(
        read_table_or_empty(spark, summary_path, summary_schema),
        read_table_or_empty(spark, ranking_path, ranking_schema),
    )


def report_paths(output_dir: str, rules: ReportRules = DEFAULT) -> tuple[str, str]:
    return (
        filesystem.join(output_dir, f"{SUMMARY_TABLE}{rules.suffix}.parquet"),
        filesystem.join(output_dir, f"{RANKING_TABLE}{rules.suffix}.parquet"),
    )
