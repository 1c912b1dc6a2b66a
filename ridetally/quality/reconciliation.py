"""Reconcile monthly row counts across landed files, published counts and the stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from ridetally.maintenance.editions import with_first_edition
from ridetally.schemas import MONTH, STRING, schema_of
from ridetally.sources.frames import create_small_dataframe
from ridetally.sources.trips import list_months, month_in_name, read_trips

_LANDED_COLUMNS = (MONTH, "landed_edition", "landed_rows")


def count_landed_table_rows(trips: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the edition and row count of each month's latest update, or else its initial load."""
    initial_counts, update_counts = (
        df.groupBy(MONTH, "edition").count().withColumn("reissued", lit(df is updates))
        for df in (with_first_edition(trips), updates)
    )
    latest_file = F.max(struct("reissued", "edition", "count")).alias("file")
    latest_by_month = (
        initial_counts.union(update_counts).groupBy(MONTH).agg(latest_file)
    )
    return latest_by_month.select(MONTH, "file.edition", "file.count").toDF(
        *_LANDED_COLUMNS
    )


def count_landed_folder_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count rows per month in a landing folder. The edition is null, as files do not record it."""
    month_names = set(map(month_in_name, list_months(spark, landing_dir))) - {None}
    months = create_small_dataframe(
        spark, zip(month_names), schema_of(source_month=STRING)
    )
    month_counts = months.join(
        read_trips(spark, landing_dir).groupBy(MONTH).count(), MONTH, "left"
    )
    return month_counts.select(MONTH, lit(None).cast("int"), zeroifnull("count")).toDF(
        *_LANDED_COLUMNS
    )


def reconcile_rows(
    landed_counts: DataFrame, published_counts: DataFrame, stored_trips: DataFrame
) -> DataFrame:
    """Return landed, published and stored row counts and the landed file's ``state`` per month.

    An edition's published count is the sum of its deduplicated batch records. A batch with a null
    count leaves the edition ``unverified``. Each file is checked against its own edition, or the
    latest if that is unknown, and is ``outdated`` if it is complete but a newer edition exists.
    """
    # Identical batch records are deduplicated before the shuffle, and later steps process only one
    # row per file.
    published_total = when(bool_and(isnotnull("row_count")), F.sum("row_count"))
    edition_counts = (
        published_counts.distinct()
        .groupBy(MONTH, "edition")
        .agg(published_total.alias("rows"))
    )
    published_by_month = edition_counts.groupBy(MONTH).agg(
        F.max("edition").alias("published_edition"),
        map_from_entries(collect_list(struct("edition", "rows"))).alias("by_edition"),
    )
    stored_counts = stored_trips.groupBy(MONTH).agg(count("*").alias("stored_rows"))
    landed_rows = col("landed_rows")
    expected_rows = col("published_rows")
    state = (
        when(landed_rows.isNull(), "missing")
        .when(expected_rows.isNull(), "unverified")
        .when(landed_rows < expected_rows, "short")
        .when(landed_rows > expected_rows, "excess")
        .when(col("published_edition") > col("landed_edition"), "outdated")
        .otherwise("complete")
    )
    edition = coalesce("landed_edition", "published_edition")
    return (
        landed_counts.join(published_by_month, MONTH, "full")
        .join(stored_counts, MONTH, "full")
        .fillna({"stored_rows": 0})
        .withColumn("published_rows", try_element_at("by_edition", edition))
        .select(*_LANDED_COLUMNS, "published_edition", "published_rows", "stored_rows")
        .withColumns({"store_gap": landed_rows - col("stored_rows"), "state": state})
    )
