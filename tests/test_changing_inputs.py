"""Test months stored as Parquet directories and schema evolution in trips and lookups."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ridetally.ingest.inspection import profile_files
from ridetally.maintenance.evolving_table import load_months
from ridetally.plans import queries as plans
from ridetally.quality.reconciliation import count_landed_folder_rows
from ridetally.schemas import TRIP_FILE_SCHEMA
from ridetally.sources.trips import NoTripFilesError, read_trips
from ridetally.streaming.queries import stream_enrich_trips
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    get_data_file_mtimes,
    make_trip,
    write_month,
)


@pytest.fixture
def landing(tmp_path):
    """Write January as a file and February as a directory with a month-like part file name."""
    landing_dir = tmp_path / "landing 1999-09"
    table = create_arrow_table([make_trip()] * 2, TRIP_FILE_SCHEMA)
    write_month(
        landing_dir,
        "2021-01",
        table.append_column("Stops", pa.array([1, 1], pa.int32())),
    )
    february_dir = landing_dir / "fhvhv_tripdata_2021-02.parquet"
    (february_dir / "day=1").mkdir(parents=True)
    (february_dir / "_SUCCESS").touch()
    pq.write_table(
        table.append_column("stops", [[2**40] * 2]),
        february_dir / "part-1234-05.parquet",
    )
    pq.write_table(
        table.append_column("app", [["x", "y"]]),
        february_dir / "day=1" / "part-0.parquet",
    )
    (landing_dir / "taxi_zone_lookup.csv").write_text(
        "LocationID,Service.Class,Borough,Zone,rank\n1,cab,N,Old,N/A\n1,cab,N,New,high\n"
    )
    return landing_dir


def test_batch_streaming_and_profiling_read_month_directories(spark, landing):
    expected_counts = [("2021-01", 2), ("2021-02", 4)]
    for trips_df in (
        read_trips(spark, str(landing)),
        stream_enrich_trips(spark, str(landing)),
    ):
        assert_rows_equal(trips_df.groupBy("source_month").count(), expected_counts)
    assert_rows_equal(
        count_landed_folder_rows(spark, str(landing)).drop("landed_edition"),
        expected_counts,
    )
    row_counts_df = (
        profile_files(spark, str(landing)).select("file_name", "row_count").distinct()
    )
    assert_rows_equal(
        row_counts_df,
        [
            (f"fhvhv_tripdata_{month}.parquet", count)
            for month, count in expected_counts
        ],
    )
    write_month(landing, "2021-03 (copy)", [make_trip()])
    counts_with_copy_df = (
        read_trips(spark, str(landing)).groupBy("source_month").count()
    )
    assert_rows_equal(counts_with_copy_df, [*expected_counts, ("2021-03", 1)])


def test_new_columns_evolve_table_schema_and_are_queryable(spark, landing, tmp_path):
    table_dir = str(tmp_path / "stored")
    assert "app" not in load_months(spark, str(landing), table_dir, ["2021-01"]).columns
    january_mtimes = get_data_file_mtimes(table_dir)
    for _ in range(2):
        stored_df = load_months(spark, str(landing), table_dir, ["2021-02"])
    expected = [(1, None)] * 2 + [(2**40, None)] * 2 + [(None, "x"), (None, "y")]
    assert_rows_equal(stored_df.select("stops", "app"), expected)
    assert january_mtimes.items() <= get_data_file_mtimes(table_dir).items()
    for source in (str(landing), table_dir):
        filtered_df = plans.filter_trips_by_expression(
            spark, source, ["source_month", "app"], "app > 'x'"
        )
        assert_rows_equal(filtered_df, [("2021-02", "y")])
    with pytest.raises(NoTripFilesError, match="2021-03"):
        load_months(spark, str(landing), table_dir, ["2021-03"])


def test_extra_lookup_columns_are_validated_reported_and_summarised(
    spark, landing, tmp_path
):
    summary_df = plans.summary_by_lookup_columns(spark, str(landing), str(tmp_path))
    assert_rows_equal(
        summary_df, [("Service.Class", "cab", 1, 6, 10.0), ("rank", "high", 1, 6, 10.0)]
    )
    expected_row = ("N", 1, "New", "cab", "high", 6, 1)
    assert_rows_equal(
        pq.read_table(tmp_path / "processed/ranked_zones_by_location.parquet"),
        [expected_row],
    )
    report_df = plans.trip_report_by_location(spark, str(landing))
    assert_rows_equal(
        report_df.filter("result = 'top_zones'").drop("result", "avg_fare"),
        [expected_row],
    )
