"""Reconcile trip counts across the report presets."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when

from ridetally.operators.cleaning import valid_trips
from ridetally.operators.lookup import PICKUP
from ridetally.plans.report import label_pickups, with_dropoff_match_count
from ridetally.plans.rules import PRESETS
from ridetally.schemas import PICKUP_ID
from ridetally.workspace import checkpoint


def compare_presets(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each pickup borough's trip count per preset, and whether the counts all ``agree``.

    The trips are scanned once for all presets, and the totals are labelled with the same code that
    the report uses.
    """
    location_totals = checkpoint(
        with_dropoff_match_count(valid_trips(trips), zones)
        .groupBy(PICKUP_ID)
        .agg(count("*").alias("once"), F.sum("dropoff_lines").alias("per_line"))
    )
    rules_by_column = {f"{name}_count": rules for name, rules in PRESETS.items()}
    preset_totals = [
        label_pickups(location_totals, zones, rules).select(
            PICKUP.borough,
            lit(column).alias("preset"),
            col("per_line" if rules.joins_raw_lookup else "once").alias("trip_count"),
        )
        for column, rules in rules_by_column.items()
    ]
    count_exprs = [
        F.sum(when(col("preset") == column, col("trip_count")).otherwise(0)).alias(
            column
        )
        for column in rules_by_column
    ]
    return (
        reduce(DataFrame.unionByName, preset_totals)
        .groupBy(PICKUP.borough)
        .agg(*count_exprs)
        .withColumn("agree", least(*rules_by_column) == greatest(*rules_by_column))
    )
