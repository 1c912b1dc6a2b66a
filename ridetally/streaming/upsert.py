"""Exactly-once upserts of micro-batches into a Parquet table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from ridetally.sources import filesystem
from ridetally.sources.sinks import PartitionedTable, read_table_or_empty, write_table


def rewrite_partitions(
    table: PartitionedTable,
    batch_id: int,
    partition_filter: Column,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions matching ``partition_filter`` with ``merge_fn`` applied to their rows.

    The merged rows are first staged next to the table, with a marker file for the batch ID. This
    makes retries idempotent: a replayed batch finds its marker and only repeats the copy, so it
    never merges into partitions that already include it or were partially overwritten.
    """
    staging_path = f"{table.path}.pending"
    marker_path = filesystem.join(staging_path, f"_BATCH_{batch_id}")
    if not filesystem.exists(table.spark, marker_path):
        merged_df = merge_fn(table.read().filter(partition_filter))
        write_table(merged_df.hint("rebalance", *table.partition_by), staging_path)
        filesystem.touch(table.spark, marker_path)
    table.replace_where(
        partition_filter, read_table_or_empty(table.spark, staging_path, table.schema)
    )
