"""Idempotent writers for Parquet tables."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from ridetally.schemas import STRING, schema_of
from ridetally.sources import filesystem
from ridetally.sources.frames import create_small_dataframe
from ridetally.task_sizes import limit_scan_partition_size

_LOADED_MARKER = "_LOADED"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_table(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    single_file: bool = False,
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the written table.

    ``single_file`` runs the final stage in one task, so use it only for final reports.
    """
    if single_file:
        df = df.coalesce(1)
    if order_by:
        df = (
            df.sortWithinPartitions(*order_by) if single_file else df.orderBy(*order_by)
        )
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    if not filesystem.exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def build_partition_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate matching the values of a partition column in ``df``, including null.

    The values are inlined as literals, one per partition, to enable partition pruning.
    """
    values = [value for (value,) in df.select(column).distinct().collect()]
    predicate = col(column).isin([value for value in values if value is not None])
    return predicate | isnull(column) if None in values else predicate


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table updated by overwriting whole partitions. Not safe for concurrent writers."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str]

    def read(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.path, self.schema)

    def load_once(self, df: DataFrame) -> bool:
        """Run the initial load unless a previous run completed it.

        Returns whether this call performed the load.
        """
        marker = filesystem.join(self.path, _LOADED_MARKER)
        if filesystem.exists(self.spark, marker):
            return False
        if filesystem.list_files(self.spark, self.path, "[!._]*"):
            raise FileExistsError(
                f"{self.path} already holds another, unpartitioned table"
            )
        self.replace_partitions(df)
        filesystem.touch(self.spark, marker)
        return True

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched.

        Each task sorts its rows by partition before writing, so tasks are kept small.
        """
        writer = df.select(*self.schema.names).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        with limit_scan_partition_size(df.sparkSession):
            writer.parquet(
                self.path, mode="overwrite", partitionBy=list(self.partition_by)
            )

    def replace_where(self, partition_filter: Column, df: DataFrame) -> None:
        """Replace all rows in the partitions matching ``partition_filter`` with ``df``.

        Unlike :meth:`replace_partitions`, this also truncates matching partitions that receive no
        new rows. They are found by comparing file listings before and after the write, so no data
        is scanned.
        """
        files_before = self._files_by_partition()
        self.replace_partitions(df)
        files_after = self._files_by_partition() if files_before else {}
        unchanged = [
            values
            for values, files in files_after.items()
            if files_before.get(values) == files
        ]
        if unchanged:
            string_schema = schema_of(**dict.fromkeys(self.partition_by, STRING))
            typed_columns = [
                col(name).cast(self.schema[name].dataType) for name in self.partition_by
            ]
            partitions = create_small_dataframe(
                self.spark, unchanged, string_schema
            ).select(*typed_columns)
            for partition in partitions.filter(partition_filter).collect():
                self._empty(partition)

    def _files_by_partition(self) -> dict[tuple[str | None, ...], set[str]]:
        """Map partition values (as strings) to data file names, using only the file listing."""
        files = defaultdict(set)
        for uri in self.read().inputFiles():
            *folders, name = unquote(uri).split("/")[-len(self.partition_by) - 1 :]
            values = [unquote(folder.partition("=")[2]) for folder in folders]
            files[
                tuple(None if value == _NULL_PARTITION else value for value in values)
            ].add(name)
        return files

    def _empty(self, partition: Row) -> None:
        spec = ", ".join(f"{name} = :{name}" for name in self.partition_by)
        self.spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION ({spec}) SELECT * FROM {{no_rows}}",
            args=partition.asDict(),
            table=self.spark.read.schema(self.schema).parquet(self.path),
            no_rows=create_small_dataframe(self.spark, [], self.schema).drop(
                *self.partition_by
            ),
        )
