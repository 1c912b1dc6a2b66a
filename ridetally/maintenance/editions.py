"""Editions (versions) of monthly files. A reissue is a full snapshot of its month, not a delta."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, map_from_arrays

from ridetally.schemas import MONTH, PICKUP_ID, TRIP_COLUMNS

FIRST_EDITION = 1


def with_first_edition(trips: DataFrame) -> DataFrame:
    return trips.withColumn("edition", lit(FIRST_EDITION))


def get_latest_editions(df: DataFrame) -> dict[str, int]:
    """Return the latest edition of each month. Collects only one row per calendar month."""
    return dict(df.groupBy(MONTH).max("edition").collect())


def editions_to_apply(
    incoming: Mapping[str, int], stored: Mapping[str, int]
) -> dict[str, int]:
    """Return the incoming editions that are not superseded by a stored reissue.

    An edition equal to the stored one is reapplied, as an interrupted run may leave a partial write.
    """
    return {
        month: edition
        for month, edition in incoming.items()
        if stored.get(month, FIRST_EDITION) <= max(edition, FIRST_EDITION)
    }


def filter_by_months(df: DataFrame, editions: Mapping[str, int]) -> DataFrame:
    return df.filter(col(MONTH).isin(list(editions)))


def filter_by_editions(df: DataFrame, editions: Mapping[str, int]) -> DataFrame:
    """Filter to the given edition of each given month. Supports predicate pushdown."""
    months_by_edition = defaultdict(list)
    for month, edition in editions.items():
        months_by_edition[edition].append(month)
    predicates = [
        (col("edition") == edition) & col(MONTH).isin(months)
        for edition, months in months_by_edition.items()
    ]
    return df.filter(reduce(or_, predicates, lit(False)))


def diff_editions(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the rows unchanged, removed and added by each reissue, per month and pickup id.

    Old and new rows are compared as multisets, using one aggregation instead of a join. Only
    reissued months are compared.
    """
    incoming = get_latest_editions(updates)
    old_df = filter_by_months(with_first_edition(trips), incoming)
    new_df = filter_by_editions(
        updates, {month: incoming[month] for month in get_latest_editions(old_df)}
    )
    is_new = col("is_new")
    combined_df = old_df.withColumn("is_new", lit(False)).unionByName(
        new_df.withColumn("is_new", lit(True))
    )

    before, after = col("before"), col("after")
    unchanged = least(before, after)
    edition_by_month = map_from_arrays(
        lit(list(incoming)), lit(list(incoming.values()))
    )
    edition = edition_by_month.cast("map<string, int>")[col(MONTH)]
    return (
        combined_df.groupBy(MONTH, *TRIP_COLUMNS)
        .agg(count_if(~is_new).alias("before"), count_if(is_new).alias("after"))
        .groupBy(MONTH, PICKUP_ID, edition.alias("edition"))
        .agg(
            F.sum(unchanged).alias("unchanged_count"),
            F.sum(before - unchanged).alias("removed_count"),
            F.sum(after - unchanged).alias("added_count"),
        )
    )
