"""Profiling of landed monthly files: row and column counts, schema drift and row previews."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyarrow.parquet import FileMetaData
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    row_number,
    to_date,
    unix_date,
    when,
)

from ridetally.functions.times import MONTH_PATTERN
from ridetally.ingest.tasks import flat_map_files
from ridetally.ingest.transfer import CorruptFileError, resolve_filesystem, read_footer
from ridetally.operators.bands import BAND, Bands
from ridetally.operators.joins import broadcast_if_small
from ridetally.operators.totals import count_trips, validity_aggregates
from ridetally.schemas import (
    INT,
    LONG,
    MONTH,
    PICKUP_ID,
    PICKUP_TIME,
    STRING,
    TRIP_COLUMNS,
    CORE_TRIP_COLUMNS,
    schema_of,
)
from ridetally.sources import filesystem
from ridetally.sources.frames import create_small_dataframe
from ridetally.sources.trips import TRIP_FILE_PATTERN, NoTripFilesError
from ridetally.workspace import stage

PREVIEW_ROWS = 10

# Epoch day for rows with a null pickup time. It sorts after every real date.
_NULL_DATE_SENTINEL = 2**31 - 1
_FILE_COLUMNS = schema_of(
    file_name=STRING,
    column_name=STRING,
    row_count=LONG,
    column_count=INT,
    data_type=STRING,
)
_ARROW_TO_SQL_TYPES = {"int32": "int", "int64": "bigint", "large_string": "string"}


def profile_files(
    spark: SparkSession, folder: str, pattern: str = TRIP_FILE_PATTERN
) -> DataFrame:
    """Return one row per file and column with the file's shape, stored type and schema drift flag.

    Only Parquet footers are read. A declared column missing from a file has a null type, which
    matters because readers load such a column as all null. A column has ``drifted`` if its type
    differs from that in the latest month's file. A month stored as a folder counts as one file.
    Corrupt files have null counts.
    """
    if not filesystem.exists(spark, folder):
        raise NoTripFilesError(f"No trip files at {folder}: the path does not exist")
    paths = filesystem.list_paths(spark, folder, pattern)
    names = [filesystem.split(path)[1] for path in paths]
    files = create_small_dataframe(
        spark, zip(names, paths), schema_of(file_name=STRING, path=STRING)
    )
    latest_file = max(
        names, key=lambda name: (re.findall(MONTH_PATTERN, name), name), default=None
    )
    column_profiles = flat_map_files(files, _profile_columns, _FILE_COLUMNS)
    stored_type = col("data_type")
    type_if_latest = when(col("file_name") == latest_file, stored_type)
    latest_type = F.max(type_if_latest).over(Window.partitionBy("column_name"))
    return column_profiles.withColumn("drifted", ~stored_type.eqNullSafe(latest_type))


def describe_months(trips: DataFrame) -> DataFrame:
    """Compute control totals per monthly file to verify that every schema version is fully read."""
    return trips.groupBy(MONTH).agg(
        *validity_aggregates(),
        count_distinct(PICKUP_ID).alias("pickup_ids"),
        count("airport_fee").alias("airport_fee_rows"),
    )


def preview_months(trips: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return each monthly file's earliest ``num_rows`` rows along with its total row count.

    Rows are ranked deterministically. Daily counts identify the days that can contain the earliest
    rows, so only those days are sorted. Each task then emits only its local top N rows per month.
    """
    dated_trips = trips.withColumn(
        BAND, coalesce(unix_date(to_date(PICKUP_TIME)), lit(_NULL_DATE_SENTINEL))
    )
    bands = Bands([MONTH])
    day_offsets = count_trips(dated_trips, bands.columns).select(
        *bands.columns,
        bands.carried_in("trip_count").alias("before"),
        F.sum("trip_count").over(Window.partitionBy(MONTH)).alias("file_rows"),
    )
    first_days = stage(day_offsets.filter(col("before") < num_rows))
    month_window = Window.partitionBy(MONTH).orderBy(
        *map(asc_nulls_last, CORE_TRIP_COLUMNS)
    )
    return (
        dated_trips.join(broadcast_if_small(first_days), bands.columns)
        .withColumn("position", row_number().over(month_window))
        .filter(col("position") <= num_rows)
        .select(MONTH, col("position").cast("long"), *CORE_TRIP_COLUMNS, "file_rows")
    )


def _profile_columns(file: dict) -> Iterator[dict]:
    column_types = dict.fromkeys(TRIP_COLUMNS)
    try:
        footers = _read_footers(file["path"])
    except CorruptFileError:
        shape = {}
    else:
        fields = [
            field for footer in footers for field in footer.schema.to_arrow_schema()
        ]
        stored_types = {field.name.lower(): _type_name(field.type) for field in fields}
        shape = {
            "row_count": sum(footer.num_rows for footer in footers),
            "column_count": len(stored_types),
        }
        column_types |= stored_types
    for name, data_type in column_types.items():
        yield {**file, **shape, "column_name": name, "data_type": data_type}


def _read_footers(uri: str) -> list[FileMetaData]:
    """Read the Parquet footer of a single file, or of every data file under a folder."""
    fs, path = resolve_filesystem(uri)
    if fs.get_file_info(path).is_file:
        return [read_footer(fs, path)]
    entries = fs.get_file_info(FileSelector(path, recursive=True))
    files = sorted(entry.path for entry in entries if entry.is_file)
    return [
        read_footer(fs, file)
        for file in files
        if not re.search("/[._]", file[len(path) :])
    ]


def _type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    return _ARROW_TO_SQL_TYPES.get(str(arrow_type), str(arrow_type))
