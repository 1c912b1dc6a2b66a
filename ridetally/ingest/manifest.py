"""Manifests of expected files, listings of landed files and download planning."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    regexp_extract,
    sequence,
    substring,
    when,
)

from ridetally.functions.text import null_if_empty
from ridetally.functions.times import MONTH_PATTERN, month_number, format_month_number
from ridetally.operators.bands import BAND, Bands
from ridetally.schemas import MONTH, STRING, schema_of
from ridetally.sources.frames import create_small_dataframe
from ridetally.sources.trips import PARQUET_SUFFIX, TRIP_FILE_PREFIX, TRIP_FILE_REGEX
from ridetally.sources.zones import LOOKUP_FILE_NAME

# Default range of months to ingest, inclusive.
FIRST_MONTH = "2020-01"
LAST_MONTH = "2022-12"

MANIFEST_SCHEMA = schema_of(file_name=STRING, source_month=STRING, url=STRING)


@dataclass(frozen=True)
class Publisher:
    """The base URL of the monthly trip files and the full URL of the lookup file."""

    trips_url: str
    lookup_url: str


def expected_files(
    spark: SparkSession,
    publisher: Publisher,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Build a manifest (name, month, URL) of the lookup and each monthly trip file in the range."""
    well_formed = all(
        re.fullmatch(MONTH_PATTERN, month) for month in (first_month, last_month)
    )
    if not well_formed or first_month > last_month:
        raise ValueError(
            f"Not a range of YYYY-MM months: {first_month} to {last_month}"
        )
    month_numbers = sequence(
        month_number(lit(first_month)), month_number(lit(last_month))
    )
    month = format_month_number(col("number"))
    name = concat(lit(TRIP_FILE_PREFIX), month, lit(PARQUET_SUFFIX))
    url = concat(lit(publisher.trips_url.rstrip("/") + "/"), name)
    monthly_files = (
        spark.tvf.explode(month_numbers).toDF("number").select(name, month, url)
    )
    return expected_lookup(spark, publisher.lookup_url).union(monthly_files)


def expected_lookup(
    spark: SparkSession, url: str, file_name: str = LOOKUP_FILE_NAME
) -> DataFrame:
    return create_small_dataframe(spark, [(file_name, None, url)], MANIFEST_SCHEMA)


def plan_fetches(
    manifest: DataFrame, source_listing: DataFrame, landed_listing: DataFrame
) -> DataFrame:
    """Determine the ``state`` and ``bytes_to_fetch`` of each file in the manifest.

    Both listings have ``file_name`` and ``size_bytes`` columns. A file is ``landed`` if it is
    non-empty and matches the source size, when known. Otherwise it is ``unpublished`` if absent
    from the source, ``missing`` if absent from the landing folder, and ``damaged`` if present.
    """
    source_files = source_listing.select(
        "file_name", col("size_bytes").alias("offered_size"), lit(True).alias("offered")
    )
    landed_files = landed_listing.select(
        "file_name", col("size_bytes").alias("landed_size")
    )
    source_size = col("offered_size")
    landed_size = col("landed_size")
    state = (
        when(
            (landed_size > 0) & (landed_size == coalesce(source_size, landed_size)),
            "landed",
        )
        .when(isnull("offered"), "unpublished")
        .when(landed_size.isNull(), "missing")
        .otherwise("damaged")
    )
    bytes_to_fetch = when(
        col("state").isin("missing", "damaged"), source_size
    ).otherwise(0)
    return (
        manifest.join(source_files, "file_name", "left")
        .join(landed_files, "file_name", "left")
        .withColumn("state", state)
        .select(*manifest.columns, "state", bytes_to_fetch.alias("bytes_to_fetch"))
    )


def list_trip_files(listing: DataFrame) -> DataFrame:
    """List the trip files the report would read, with their position by name and the total count.

    Files that match the pattern but have no valid month in their name get a null ``source_month``.
    """
    name = col("file_name")
    anchored_regex = rf"\A{TRIP_FILE_REGEX}\z"
    files = listing.filter(
        name.startswith(TRIP_FILE_PREFIX) & name.endswith(PARQUET_SUFFIX)
    )
    files = files.withColumn(
        BAND, substring(name, 1, len(TRIP_FILE_PREFIX + "YYYY-MM"))
    )
    bands = Bands(keys=[])
    offsets = (
        files.groupBy(BAND)
        .count()
        .select(
            BAND,
            bands.carried_in("count").alias("before"),
            F.sum("count").over(Window.partitionBy()).alias("file_count"),
        )
    )
    return files.join(offsets, BAND).select(
        "file_name",
        "size_bytes",
        (col("before") + bands.running_sum(lit(1), "file_name")).alias("position"),
        null_if_empty(regexp_extract(name, anchored_regex, 1)).alias(MONTH),
        "file_count",
    )
