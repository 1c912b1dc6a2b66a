"""A stored table of all trip rows, with one partition per monthly file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ridetally.maintenance.editions import (
    with_first_edition,
    editions_to_apply,
    filter_by_editions,
    filter_by_months,
    get_latest_editions,
)
from ridetally.operators.totals import validity_aggregates
from ridetally.schemas import MONTH, TRIP_UPDATES_SCHEMA
from ridetally.sources import filesystem
from ridetally.sources.sinks import PartitionedTable

_INITIAL_LOAD_MARKER = "_FIRST_LOAD_"


def trip_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the trip table, named so that other queries can use ``folder`` as a data folder."""
    return PartitionedTable(
        spark, filesystem.join(folder, "trips.parquet"), TRIP_UPDATES_SCHEMA, [MONTH]
    )


def write_initial_load(trips: DataFrame, folder: str) -> None:
    """Write ``trips`` as the first edition of their months, unless already loaded.

    A marker file is written for each month so that later merges can distinguish replaced months
    from added ones.
    """
    spark = trips.sparkSession
    table = trip_table(trips.sparkSession, folder)
    table.load_once(with_first_edition(trips))
    completion_marker = filesystem.join(table.path, f"{_INITIAL_LOAD_MARKER}RECORDED")
    if not filesystem.exists(spark, completion_marker):
        for partition in filesystem.list_paths(spark, table.path, f"{MONTH}=*"):
            month_marker = _INITIAL_LOAD_MARKER + partition.rpartition("=")[2]
            filesystem.touch(spark, filesystem.join(table.path, month_marker))
        filesystem.touch(spark, completion_marker)


def merge_updates(updates: DataFrame, folder: str) -> DataFrame:
    """Apply the latest incoming edition of each month and return a summary of the merged table.

    The write needs no shuffle and leaves other partitions untouched. Each month is overwritten
    from ``updates`` alone, so the merge is idempotent, even after an interrupted run.
    ``action`` is ``replaced`` for an overwritten month of the initial load, ``added`` for a new
    month and ``kept`` for an untouched one. It is also stable across reruns.
    """
    table = trip_table(updates.sparkSession, folder)
    incoming = get_latest_editions(updates)
    stored = get_latest_editions(filter_by_months(table.read(), incoming))
    to_apply = editions_to_apply(incoming, stored)
    table.replace_partitions(filter_by_editions(updates, to_apply))

    markers = set(filesystem.list_names(table.spark, table.path))
    replaced_months = [
        name for name in to_apply if _INITIAL_LOAD_MARKER + name in markers
    ]
    month = col(MONTH)
    action = (
        when(~month.isin(list(to_apply)), "kept")
        .when(month.isin(replaced_months), "replaced")
        .otherwise("added")
    )
    return (
        table.read()
        .groupBy(MONTH, "edition")
        .agg(*validity_aggregates())
        .select(
            MONTH,
            "edition",
            action.alias("action"),
            "row_count",
            "valid_count",
            "fare_sum",
        )
    )
