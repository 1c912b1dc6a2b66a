"""Helpers for configuring and running streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ridetally.sources import filesystem
from ridetally.sources.sinks import write_table

CHECKPOINT_FOLDER = "checkpoint"

_POLL_SECONDS = 5


def snapshot_lookup(zones: DataFrame, output_dir: str) -> DataFrame:
    """Snapshot the zone lookup to the job's output directory for use until the job restarts.

    The source file may be replaced while the stream runs. Streaming plans also cannot assign line
    numbers to a CSV file, so those must be materialized first.
    """
    return write_table(zones, filesystem.join(output_dir, "lookup_snapshot.parquet"))


def foreach_batch_writer(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a checkpointed ``foreachBatch`` writer that calls ``process_batch`` per micro-batch.

    After a restart, Spark replays the unfinished batch with the same batch ID. Operations inside
    ``process_batch`` are not pushed down to the scan, so select columns beforehand.
    """
    writer = stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    return writer.option(
        "checkpointLocation", filesystem.join(output_dir, CHECKPOINT_FOLDER)
    )


def run_streams(*writers: DataStreamWriter, every: str | None = None) -> None:
    """Run the streaming queries until all available files are processed.

    With a trigger interval such as ``"5 minutes"``, poll for new files until stopped. If one
    query fails, the others are stopped and its error is raised.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    active_queries = []
    try:
        for writer in writers:
            active_queries.append(writer.trigger(**trigger).start())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()
