"""Helpers for building small test datasets and comparing results."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridetally import schemas
from ridetally.catalog import sql_definition, with_common_ctes

TABLE_SCHEMAS = {
    "trips": schemas.TRIPS_SCHEMA,
    "trip_updates": schemas.TRIP_UPDATES_SCHEMA,
    "zones": schemas.ZONES_SCHEMA,
    "zone_changes": schemas.ZONE_CHANGES_SCHEMA,
    "lookup_downloads": schemas.LOOKUP_DOWNLOADS_SCHEMA,
    "published_files": schemas.PUBLISHED_FILES_SCHEMA,
    "published_counts": schemas.PUBLISHED_COUNTS_SCHEMA,
    "landed_files": schemas.LANDED_FILES_SCHEMA,
}


def make_trip(pickup=1, dropoff=2, fare=10.0, month="2021-01", **columns) -> dict:
    route = {"pulocationid": pickup, "dolocationid": dropoff}
    return {"source_month": month, **route, "base_passenger_fare": fare, **columns}


def make_zone_rows(*lines: Sequence) -> list[tuple]:
    """Build zone lookup rows with line numbers starting at 2 to account for the header."""
    return [(line_number, *line) for line_number, line in enumerate(lines, start=2)]


def create_arrow_table(rows: Iterable[dict | Sequence], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable, schema: StructType = schemas.TRIPS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_tables(output_dir: Path, **rows_by_table: Iterable) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_month(output_dir: Path, month: str, rows: Iterable[dict] | pa.Table) -> Path:
    output_dir.mkdir(parents=True, exist_ok=True)
    path = output_dir / f"fhvhv_tripdata_{month}.parquet"
    table = (
        rows
        if isinstance(rows, pa.Table)
        else create_arrow_table(rows, schemas.TRIP_FILE_SCHEMA)
    )
    pq.write_table(table, path)
    return path


def get_data_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of each part file under a directory, keyed by path."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB query with the common CTEs (``valid``, ``labelled``, etc.) and return its rows."""
    return collect_rows(run_sql(data_dir, with_common_ctes(statement)))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, tolerating only float error from summation order."""
    actual = sorted(collect_rows(result), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_tables_equal(result: DataFrame, expected: pa.Table) -> None:
    actual = result.toArrow()
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in t.schema] for t in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_rows_equal(actual, collect_rows(expected))


def assert_matches_definition(
    result: DataFrame, query_name: str, data_dir: str
) -> None:
    assert_tables_equal(result, run_sql(data_dir, sql_definition(query_name)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _row_sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]
