"""Readers for the zone lookup."""

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from ridetally.schemas import LOOKUP_FILE_SCHEMA, STRING, ZONES_SCHEMA, schema_of
from ridetally.sources import filesystem
from ridetally.sources.trips import PARQUET_SUFFIX

# File name used by the publisher.
LOOKUP_FILE_NAME = "taxi_zone_lookup.csv"
LOOKUP_HEADER = tuple(LOOKUP_FILE_SCHEMA.names)
# The note column's name varies by publisher, so the first extra column is used as the note.
REQUIRED_HEADER = LOOKUP_HEADER[:-1]

_FIRST_DATA_LINE = 2
*_KEY_COLUMNS, _NOTE = ZONES_SCHEMA.names
# Names reserved by the report. Extra lookup columns must not collide with them.
_REPORT_COLUMNS = "pulocationid pickup_borough pickup_zone trip_count fare_sum avg_fare rank result".split()


class InvalidLookupError(ValueError):
    """Raised when a file is not a valid zone lookup, for example a saved error page."""


def read_zones(spark: SparkSession, path: str, first_is_note: bool = True) -> DataFrame:
    """Read the raw zone lookup from a ``*.parquet`` table or a CSV file with a header.

    CSV fields are not trimmed. Empty fields and non-integer IDs become null, while ``N/A`` stays a
    string. ``line_no`` records file order, the tiebreaker for duplicate IDs. All extra columns are
    kept, and the first is renamed to ``zone_note`` if ``first_is_note`` is set.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No zone lookup at {path}")
    if path.rstrip("/").endswith(PARQUET_SUFFIX):
        return spark.read.schema(ZONES_SCHEMA).parquet(path)
    header = _csv_reader(spark).csv(path).columns
    if not set(header).issuperset(REQUIRED_HEADER):
        raise InvalidLookupError(
            f"{path} lacks one of the columns {', '.join(REQUIRED_HEADER)}"
        )
    extra_columns = _normalise_extra_headers(header, first_is_note)
    column_mapping = dict(zip(REQUIRED_HEADER, _KEY_COLUMNS[1:])) | extra_columns
    declared_types = {field.name: field.dataType for field in LOOKUP_FILE_SCHEMA}
    schema = schema_of(
        **{raw_name: declared_types.get(raw_name, STRING) for raw_name in header}
    )
    df = _csv_reader(spark).csv(path, schema).toDF(*map(column_mapping.get, header))
    # A multi-line CSV is never split across tasks, so the generated IDs are consecutive.
    df = df.withColumn("line_no", monotonically_increasing_id() + _FIRST_DATA_LINE)
    note_placeholder = (
        [lit(None).cast(STRING).alias(_NOTE)]
        if first_is_note and not extra_columns
        else []
    )
    return df.select(*_KEY_COLUMNS, *extra_columns.values(), *note_placeholder)


def read_extra_headers(spark: SparkSession, path: str) -> list[str]:
    """Return the original names of the lookup's extra columns, in header order."""
    if path.rstrip("/").endswith(PARQUET_SUFFIX):
        return [_NOTE]
    return list(
        _normalise_extra_headers(
            _csv_reader(spark).csv(path).columns, first_is_note=False
        )
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(header=True, multiLine=True, escape='"')


def _normalise_extra_headers(header: list[str], first_is_note: bool) -> dict[str, str]:
    """Map each extra header to a normalised column name, appending underscores until it is unique."""
    column_mapping: dict[str, str] = {}
    for raw_name in header:
        if raw_name not in REQUIRED_HEADER:
            name = (
                _NOTE
                if first_is_note and not column_mapping
                else re.sub(r"\W", "_", raw_name.lower())
            )
            while name in (*_KEY_COLUMNS, *_REPORT_COLUMNS, *column_mapping.values()):
                name += "_"
            column_mapping[raw_name] = name
    return column_mapping
