"""Audit the zone lookup for data quality issues and count the affected trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from ridetally.operators.cleaning import is_complete, valid_trips
from ridetally.operators.ends import explode_trip_ends
from ridetally.operators.joins import broadcast_if_small
from ridetally.operators.lookup import (
    LABEL_COLUMNS,
    clean_lookup,
    nullify_missing_tokens,
)
from ridetally.operators.totals import sum_columns
from ridetally.plans.rules import BY_LOCATION, DEFAULT, ReportRules
from ridetally.schemas import MONTH


def classify_lookup_lines(zones: DataFrame) -> DataFrame:
    """Classify each lookup row by its cleaning outcome under the default and strict rules.

    The status is ``incomplete``, ``kept``, ``repeat`` (same labels as the row kept for its id) or
    ``conflict`` (different labels from that row).
    """
    classified = _with_line_status(
        _with_line_status(zones, DEFAULT, "verdict"), BY_LOCATION, "strict_verdict"
    )
    return classified.select("line_no", "locationid", "verdict", "strict_verdict")


def lookup_coverage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ids in use whose lookup entry is missing, incomplete, conflicting or duplicated."""
    usage = (
        explode_trip_ends(valid_trips(trips), MONTH)
        .groupBy("locationid", MONTH)
        .agg(*sum_columns("pickups", "dropoffs"))
        .groupBy("locationid")
        .agg(
            *sum_columns("pickups", "dropoffs"),
            F.min(MONTH).alias("first_month"),
            F.max(MONTH).alias("last_month"),
        )
    )
    labels = when(is_complete(zones, LABEL_COLUMNS), struct(*LABEL_COLUMNS))
    lookup_stats = zones.groupBy("locationid").agg(
        count("*").alias("lookup_rows"),
        (F.min(labels) != F.max(labels)).alias("labels_differ"),
    )
    problem = (
        when(col("lookup_rows") == 0, "absent")
        .when(isnull("labels_differ"), "incomplete")
        .when(col("labels_differ"), "conflicting")
        .when(col("lookup_rows") > 1, "repeated")
    )
    return (
        usage.join(broadcast_if_small(lookup_stats), "locationid", "left")
        .fillna({"lookup_rows": 0})
        .select(
            "locationid", problem.alias("problem"), "lookup_rows", *usage.columns[1:]
        )
        .filter(isnotnull("problem"))
    )


def _with_line_status(
    zones: DataFrame, rules: ReportRules, status_column: str
) -> DataFrame:
    lookup = nullify_missing_tokens(zones) if rules.tokens_are_null else zones
    labels = struct(*LABEL_COLUMNS)
    deduplicated = clean_lookup(lookup, rules.required).select(
        "locationid", col("line_no").alias("kept_line"), labels.alias("kept_labels")
    )
    status = (
        when(~is_complete(lookup, ["locationid", *rules.required]), "incomplete")
        .when(col("line_no") == col("kept_line"), "kept")
        .when(labels == col("kept_labels"), "repeat")
        .otherwise("conflict")
    )
    joined = lookup.join(broadcast_if_small(deduplicated), "locationid", "left")
    return joined.select(*lookup.columns, status.alias(status_column))
