"""Build DataFrames from small driver-side lists of job metadata, such as months or file names."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridetally.schemas import LONG, STRING, schema_of
from ridetally.sources import filesystem

FILE_LISTING_SCHEMA = schema_of(file_name=STRING, path=STRING, size_bytes=LONG)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame via Arrow, so Spark knows its size and starts no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def folder_listing(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return the name, path and size of each matching file in ``folder``.

    Spark's ``binaryFile`` source would skip the empty files left by interrupted downloads.
    """
    return create_small_dataframe(
        spark, filesystem.list_files(spark, folder, pattern), FILE_LISTING_SCHEMA
    )
