"""Batch and streaming readers for trips stored as monthly files or as a table.

Reads always use an explicit schema. Inference would apply one file's footer to all files, and
schema merging fails when an ID is 32-bit in one month and 64-bit in the next. Undeclared columns
are inferred per month, and only when requested.
"""

import re
from collections.abc import Iterable, Sequence
from fnmatch import fnmatchcase
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_substr,
    substring,
    substring_index,
)
from pyspark.sql.types import StructType

from ridetally.functions.times import MONTH_PATTERN
from ridetally.schemas import MONTH, TRIP_FILE_SCHEMA, TRIPS_SCHEMA, schema_of
from ridetally.sources import filesystem
from ridetally.sources.frames import create_small_dataframe

# The publisher names each monthly file <prefix>YYYY-MM<suffix>.
TRIP_FILE_PREFIX = "fhvhv_tripdata_"
PARQUET_SUFFIX = ".parquet"
TRIP_FILE_PATTERN = f"{TRIP_FILE_PREFIX}*{PARQUET_SUFFIX}"
TRIP_FILE_REGEX = (
    f"{re.escape(TRIP_FILE_PREFIX)}({MONTH_PATTERN}){re.escape(PARQUET_SUFFIX)}"
)

# Cap the micro-batch size so that little work is lost if a stream stops while processing a backlog.
BATCH_BYTES = 256 * 1024**3


class NoTripFilesError(FileNotFoundError):
    """Raised when the source contains no matching trip files."""


def read_trips(
    spark: SparkSession,
    source: str | Sequence[str],
    pattern: str = TRIP_FILE_PATTERN,
    columns: Sequence[str] | None = tuple(TRIPS_SCHEMA.names),
) -> DataFrame:
    """Read all trips in ``source``, selecting ``columns``, or every stored column if ``None``.

    ``source`` is a folder of monthly paths matching ``pattern``, a list of monthly paths, or a table
    (a ``*.parquet`` file or dataset with a ``source_month`` column). A monthly path is a file or
    folder whose name determines ``source_month``. Columns missing from a month are read as null.
    """
    needs_inference = columns is None or not {name.lower() for name in columns} <= set(
        TRIPS_SCHEMA.names
    )
    if (
        isinstance(source, str)
        and _is_table(source)
        and filesystem.exists(spark, source)
    ):
        paths = (
            (filesystem.list_paths(spark, source, "*=*") or [source])
            if needs_inference
            else []
        )
        df = spark.read.schema(
            schema_of(TRIPS_SCHEMA, _infer_extra_columns(spark, paths))
        ).parquet(source)
    else:
        month_paths = list_months(spark, source, pattern)
        schema = schema_of(
            TRIP_FILE_SCHEMA,
            _infer_extra_columns(spark, month_paths if needs_inference else []),
        )
        df = spark.read.schema(schema).parquet(*month_paths, recursiveFileLookup=True)
        if columns is None or MONTH in columns:
            df = _with_month(df, _month_from_path(month_paths))
    return df if columns is None else df.select(*columns)


def list_months(
    spark: SparkSession, source: str | Sequence[str], pattern: str = TRIP_FILE_PATTERN
) -> dict[str, bool]:
    """Return ``{path: is_file}`` for each monthly path in a folder or list."""
    if isinstance(source, str):
        month_paths = filesystem.list_paths(spark, source, pattern)
    else:
        month_paths = {
            filesystem.qualify_path(spark, path): filesystem.is_file(spark, path)
            for path in source
        }
    if not month_paths:
        raise NoTripFilesError(f"No trip files match {pattern} in {source}")
    return month_paths


def month_in_name(path: str) -> str | None:
    match = re.search(MONTH_PATTERN, filesystem.split(path)[1])
    return match and match[0]


def stream_trips(
    spark: SparkSession,
    source: str,
    pattern: str = TRIP_FILE_PATTERN,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream trips as they arrive in a landing folder or are appended to a table."""
    if _is_table(source):
        return stream_table(spark, source, TRIPS_SCHEMA, batch_bytes)
    reader = spark.readStream.schema(TRIP_FILE_SCHEMA).option(
        "maxBytesPerTrigger", batch_bytes
    )
    df = reader.parquet(filesystem.join(source, pattern), recursiveFileLookup=True)
    return _with_month(
        df, _month_from_child_name(filesystem.qualify_path(spark, source))
    )


def stream_table(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a Parquet table as a file stream."""
    if filesystem.is_file(spark, path):
        # File streams require a folder or a glob, so wrap a single file's name in a glob.
        folder, name = filesystem.split(path)
        path = filesystem.join(folder, f"{{{name}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def _is_table(source: str) -> bool:
    name = filesystem.split(source)[1]
    return name.endswith(PARQUET_SUFFIX) and not fnmatchcase(name, TRIP_FILE_PATTERN)


def _infer_extra_columns(spark: SparkSession, paths: Iterable[str]) -> StructType:
    """Infer the undeclared columns across ``paths``, lowercasing names and widening types."""
    extra_schemas = [StructType()]
    for path in paths:
        if (
            not spark.read.schema(TRIPS_SCHEMA)
            .parquet(path, recursiveFileLookup=True)
            .inputFiles()
        ):
            continue
        file_schema = spark.read.parquet(
            path, mergeSchema=True, recursiveFileLookup=True
        ).schema
        types = {field.name.lower(): field.dataType for field in file_schema}
        schema = schema_of(
            **{
                name: dtype
                for name, dtype in types.items()
                if name not in TRIPS_SCHEMA.names
            }
        )
        if schema not in extra_schemas:
            extra_schemas.append(schema)
    if len(extra_schemas) <= 2:
        return extra_schemas[-1]
    empty_dfs = [
        create_small_dataframe(spark, [], schema) for schema in extra_schemas[1:]
    ]
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), empty_dfs
    ).schema


def _month_from_path(month_paths: dict[str, bool]) -> Column:
    """Extract the month from the file path, preferring substring to regex as it runs per row."""
    folders, names = zip(*map(filesystem.split, month_paths))
    only_files = all(month_paths.values())
    if all(re.fullmatch(TRIP_FILE_REGEX, name) for name in names):
        if only_files:
            return substring(
                "_metadata.file_name", len(TRIP_FILE_PREFIX) + 1, len("YYYY-MM")
            )
        path_suffix = substring_index("_metadata.file_path", f"/{TRIP_FILE_PREFIX}", -1)
        return substring(path_suffix, 1, len("YYYY-MM"))
    if only_files:
        return regexp_substr("_metadata.file_name", lit(MONTH_PATTERN))
    if len(set(folders)) > 1:
        raise ValueError(
            "Months that are folders with irregular names must lie side by side."
        )
    return _month_from_child_name(folders[0])


def _month_from_child_name(folder: str) -> Column:
    """Extract the month from the component of each row's file path directly below ``folder``."""
    depth = len(re.findall("[^/]+", folder))
    month_regex = f"^(?:[^/]+/+){{{depth}}}[^/]*?({MONTH_PATTERN})"
    return nullif(regexp_extract("_metadata.file_path", month_regex, 1), lit(""))


def _with_month(df: DataFrame, month: Column) -> DataFrame:
    # The filter is always true. If a query references no _metadata field, Spark populates all of
    # them, and generating the row index slows the scan significantly.
    return df.filter("_metadata.file_size >= 0").select(month.alias(MONTH), "*")
