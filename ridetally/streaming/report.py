"""Streaming trip report, overwritten on each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ridetally.plans.job import OUTPUT_FOLDER, Report, read_report, write_report
from ridetally.plans.report import pickup_totals
from ridetally.sources import filesystem
from ridetally.streaming.runner import foreach_batch_writer, snapshot_lookup


def report_stream(
    trips: DataFrame, zones: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Build a writer that derives both report tables from stateful totals per pickup location ID.

    The tables are fully overwritten, so a zone that drops out of the top ranks is removed.
    """
    zones = snapshot_lookup(zones, output_dir)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        write_report(batch_df, zones, filesystem.join(output_dir, OUTPUT_FOLDER))

    return foreach_batch_writer(
        pickup_totals(trips, zones), output_dir, write_batch, mode="complete"
    )


def read_current_report(spark: SparkSession, output_dir: str) -> Report:
    return read_report(spark, filesystem.join(output_dir, OUTPUT_FOLDER))
