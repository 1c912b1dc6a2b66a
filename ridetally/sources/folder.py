"""Access to the input data folder used by named queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridetally import schemas
from ridetally.sources import filesystem
from ridetally.sources.trips import PARQUET_SUFFIX, read_trips
from ridetally.sources.zones import LOOKUP_FILE_NAME, read_zones

_EXTRA_TABLE_SCHEMAS = {
    "trip_updates": schemas.TRIP_UPDATES_SCHEMA,
    "zone_changes": schemas.ZONE_CHANGES_SCHEMA,
    "lookup_downloads": schemas.LOOKUP_DOWNLOADS_SCHEMA,
    "published_files": schemas.PUBLISHED_FILES_SCHEMA,
    "published_counts": schemas.PUBLISHED_COUNTS_SCHEMA,
    "landed_files": schemas.LANDED_FILES_SCHEMA,
}


@dataclass(frozen=True)
class DataFolder:
    """A folder of tables named ``<table>.parquet``.

    Landing folders are also supported: reads fall back to the monthly files if there is no
    ``trips`` table, and to the lookup CSV if there is no ``zones`` table.
    """

    spark: SparkSession
    path: str

    def table_path(self, name: str) -> str:
        return filesystem.join(self.path, name + PARQUET_SUFFIX)

    def trips_path(self) -> str:
        return self._table_or("trips", self.path)

    def zones_path(self) -> str:
        return self._table_or("zones", filesystem.join(self.path, LOOKUP_FILE_NAME))

    def trips(self, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Read trips with the declared columns plus any ``extra_columns`` not already among them."""
        undeclared = [
            name
            for name in extra_columns
            if name.lower() not in schemas.TRIPS_SCHEMA.names
        ]
        return read_trips(
            self.spark,
            self.trips_path(),
            columns=schemas.TRIPS_SCHEMA.names + undeclared,
        )

    def zones(self) -> DataFrame:
        return read_zones(self.spark, self.zones_path())

    def table(self, name: str) -> DataFrame:
        path = self.table_path(name)
        if not filesystem.exists(self.spark, path):
            raise FileNotFoundError(f"No {name} table at {path}")
        return self.spark.read.schema(_EXTRA_TABLE_SCHEMAS[name]).parquet(path)

    def _table_or(self, name: str, fallback: str) -> str:
        path = self.table_path(name)
        return path if filesystem.exists(self.spark, path) else fallback
