"""Route incoming rows to the enriched trips table or the quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ridetally.operators.cleaning import filter_invalid_trips
from ridetally.operators.lookup import ENRICHED_TRIPS_SCHEMA, enrich_trips
from ridetally.quality.quarantine import QUARANTINE_TABLE
from ridetally.schemas import STRING, TRIPS_SCHEMA, schema_of
from ridetally.sources import filesystem
from ridetally.sources.sinks import read_table_or_empty
from ridetally.streaming.runner import CHECKPOINT_FOLDER, snapshot_lookup

ENRICHED_TABLE = "enriched_trips.parquet"


def enrich_streams(
    trips: DataFrame, zones: DataFrame, folder: str
) -> list[DataStreamWriter]:
    """Build the enriched and quarantine stream writers. Each row is appended to exactly one table.

    Both are stateless and avoid shuffling trips. Spark's file sink logs the files of each committed
    batch, so readers never see uncommitted files.
    """
    return [
        _build_append_writer(
            enrich_trips(trips, snapshot_lookup(zones, folder)), folder, ENRICHED_TABLE
        ),
        _build_append_writer(filter_invalid_trips(trips), folder, QUARANTINE_TABLE),
    ]


def read_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return read_table_or_empty(
        spark, filesystem.join(folder, ENRICHED_TABLE), ENRICHED_TRIPS_SCHEMA
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    path = filesystem.join(folder, QUARANTINE_TABLE)
    return read_table_or_empty(spark, path, schema_of(TRIPS_SCHEMA, outcome=STRING))


def _build_append_writer(df: DataFrame, folder: str, table: str) -> DataStreamWriter:
    return df.writeStream.format("parquet").options(
        path=filesystem.join(folder, table),
        checkpointLocation=filesystem.join(folder, CHECKPOINT_FOLDER, table),
    )
