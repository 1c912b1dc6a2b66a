"""Streaming totals per month and pickup ID, based on the latest edition of each monthly file."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ridetally.maintenance.incremental_report import (
    compute_edition_totals,
    totals_table,
)
from ridetally.operators.totals import sum_columns
from ridetally.schemas import FARE, MONTH, PICKUP_ID, ROUTE
from ridetally.sources.sinks import build_partition_filter
from ridetally.streaming.runner import foreach_batch_writer
from ridetally.streaming.upsert import rewrite_partitions
from ridetally.workspace import checkpoint


def editions_stream(trip_updates: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain monthly totals as editions arrive, possibly out of order or in multiple parts.

    Rows from the stored edition are added to the month's totals, a newer edition replaces the
    totals, and an older edition is ignored. The target table is the only state.
    """
    projected = trip_updates.select(MONTH, "edition", *ROUTE, FARE)
    return foreach_batch_writer(projected, folder, partial(_merge_batch, folder))


def _merge_batch(folder: str, rows: DataFrame, batch_id: int) -> None:
    batch_totals = checkpoint(compute_edition_totals(rows))

    def merge_updates(existing: DataFrame) -> DataFrame:
        return (
            existing.unionByName(batch_totals)
            .withColumn("newest", F.max("edition").over(Window.partitionBy(MONTH)))
            .filter("edition = newest")
            .groupBy(MONTH, PICKUP_ID, "edition")
            .agg(*sum_columns("row_count", "trip_count", "fare_sum"))
        )

    table = totals_table(rows.sparkSession, folder)
    rewrite_partitions(
        table, batch_id, build_partition_filter(batch_totals, MONTH), merge_updates
    )
