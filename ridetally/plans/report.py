"""DataFrame transformations that build the two report tables.

Trips are aggregated by pickup id in a single scan of three columns. Labels, means and ranks are
all computed on those aggregates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from ridetally.operators.cleaning import drop_incomplete_rows, valid_trips
from ridetally.operators.joins import broadcast_if_small
from ridetally.operators.lookup import (
    PICKUP,
    add_labels,
    clean_lookup,
    nullify_missing_tokens,
)
from ridetally.operators.ranking import top_with_ties
from ridetally.operators.totals import fare_totals, mean_fare, merge_totals
from ridetally.plans.rules import DEFAULT, ReportRules
from ridetally.schemas import DROPOFF_ID, FARE, PICKUP_ID

TOP_ZONES = 3


def borough_summary(
    trips: DataFrame, zones: DataFrame, rules: ReportRules = DEFAULT
) -> DataFrame:
    """Return the valid trip count and mean fare per pickup borough, busiest first."""
    labelled = label_pickups(pickup_totals(trips, zones, rules), zones, rules)
    return summarise_boroughs(labelled, rules).orderBy(*summary_order())


def top_zones(
    trips: DataFrame, zones: DataFrame, rules: ReportRules = DEFAULT, k: int = TOP_ZONES
) -> DataFrame:
    """Return each borough's ``k`` busiest pickup zones, with ties, sorted by borough and rank."""
    rules = rules.for_lookup(zones)
    totals = zone_totals(pickup_totals(trips, zones, rules), zones, rules)
    return rank_zones(totals, rules, k).orderBy(*ranking_order(rules))


def pickup_totals(
    trips: DataFrame, zones: DataFrame, rules: ReportRules = DEFAULT
) -> DataFrame:
    """Compute ``trip_count`` and ``fare_sum`` of the valid trips per pickup id."""
    if not rules.joins_raw_lookup:
        return fare_totals(valid_trips(trips), [PICKUP_ID])
    match_count = col("dropoff_lines")
    return (
        with_dropoff_match_count(valid_trips(trips), zones)
        .groupBy(PICKUP_ID)
        .agg(
            F.sum(match_count).alias("trip_count"),
            F.sum(match_count * col(FARE)).alias("fare_sum"),
        )
    )


def with_dropoff_match_count(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``dropoff_lines``, the fan-out of a left join to the raw lookup on dropoff id.

    Weighting by this column gives the same totals as that join without producing duplicate rows.
    """
    match_counts = zones.groupBy("locationid").count().toDF(DROPOFF_ID, "dropoff_lines")
    return trips.join(broadcast_if_small(match_counts), DROPOFF_ID, "left").fillna(
        {"dropoff_lines": 1}
    )


def label_pickups(
    location_totals: DataFrame, zones: DataFrame, rules: ReportRules = DEFAULT
) -> DataFrame:
    """Join lookup labels to the totals per pickup id according to ``rules``.

    Rows without a borough are dropped unless ``rules.keep_unlabelled`` is set.
    """
    rules = rules.for_lookup(zones)
    lookup = nullify_missing_tokens(zones) if rules.tokens_are_null else zones
    if not rules.joins_raw_lookup:
        lookup = clean_lookup(lookup, rules.required)
    labelled = add_labels(location_totals, lookup, PICKUP, extra=rules.further)
    return (
        labelled
        if rules.keep_unlabelled
        else drop_incomplete_rows(labelled, [PICKUP.borough])
    )


def zone_totals(
    location_totals: DataFrame, zones: DataFrame, rules: ReportRules = DEFAULT
) -> DataFrame:
    """Roll up totals to the ranking grain: at most one row per lookup row, plus a null group."""
    return merge_totals(
        label_pickups(location_totals, zones, rules),
        rules.for_lookup(zones).ranking_keys,
    )


def summarise_boroughs(totals: DataFrame, rules: ReportRules = DEFAULT) -> DataFrame:
    return merge_totals(totals, [PICKUP.borough]).select(
        PICKUP.borough, "trip_count", rules.rounding(mean_fare()).alias("avg_fare")
    )


def rank_zones(
    totals: DataFrame, rules: ReportRules = DEFAULT, k: int = TOP_ZONES
) -> DataFrame:
    if not rules.keep_unlabelled:
        totals = drop_incomplete_rows(totals, [PICKUP.zone])
    return top_with_ties(
        totals.select(*rules.ranking_keys, "trip_count"), [PICKUP.borough], k
    )


def summary_order() -> list[Column | str]:
    return [desc("trip_count"), PICKUP.borough]


def ranking_order(rules: ReportRules) -> list[str]:
    borough, *other_keys = rules.ranking_keys
    return [borough, "rank", *other_keys]
