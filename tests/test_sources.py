"""Tests for readers, writers and the shared working directory."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ridetally import workspace
from ridetally.schemas import LONG, STRING, TRIPS_SCHEMA, schema_of
from ridetally.sources import filesystem
from ridetally.sources.sinks import PartitionedTable, build_partition_filter
from ridetally.sources.trips import NoTripFilesError, read_trips
from ridetally.sources.zones import InvalidLookupError, read_zones
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    create_df,
    collect_rows,
    make_trip,
    write_month,
)

CELL_SCHEMA = schema_of(value=LONG, row=STRING, column=STRING)


@pytest.fixture
def drifted(tmp_path):
    legacy_columns = {
        "PULocationID": pa.array([7], pa.int32()),
        "airport_fee": pa.nulls(1),
        "extra": ["?"],
    }
    files = [
        write_month(tmp_path, "2020-01", pa.table(legacy_columns)),
        write_month(tmp_path, "2020-02", pa.table({"pulocationid": [8, 8]})),
        write_month(tmp_path, "2021-05", [make_trip(2**40, airport_fee=2.5)]),
    ]
    pq.write_table(
        pa.table(legacy_columns), tmp_path / "ferry_tripdata_2020-01.parquet"
    )
    write_month(tmp_path / "archive", "2019-01", [make_trip()])
    (tmp_path / "fhvhv_tripdata_2021-06.parquet.part").write_text("half a file")
    return files


def test_read_trips_handles_schema_drift(spark, tmp_path, drifted):
    trips = read_trips(spark, str(tmp_path))
    assert trips.dtypes == create_df(spark, [], TRIPS_SCHEMA).dtypes
    assert_rows_equal(
        trips.select("source_month", "pulocationid", "airport_fee"),
        [
            ("2020-01", 7, None),
            ("2020-02", 8, None),
            ("2020-02", 8, None),
            ("2021-05", 2**40, 2.5),
        ],
    )


def test_read_trips_accepts_explicit_file_paths(spark, drifted):
    columns = ["pulocationid", "source_month"]
    trips = read_trips(spark, [str(drifted[0]), str(drifted[2])], columns=columns)
    assert_rows_equal(trips, [(7, "2020-01"), (2**40, "2021-05")])
    assert_rows_equal(
        read_trips(spark, str(drifted[0]), columns=columns), [(7, "2020-01")]
    )


def test_source_month_is_parsed_from_nonstandard_filenames(spark, tmp_path):
    for name in ("second half of 2021-07", "2021-13"):
        write_month(tmp_path, name, [make_trip()])
    assert_rows_equal(
        read_trips(spark, str(tmp_path), columns=["source_month"]),
        [("2021-07",), (None,)],
    )


@pytest.mark.parametrize("source", ["", "absent", "absent.parquet", None])
def test_read_trips_raises_when_no_files_match(spark, tmp_path, source):
    with pytest.raises(NoTripFilesError):
        read_trips(spark, [] if source is None else str(tmp_path / source))


def test_read_zones_preserves_row_order_and_string_values(spark, tmp_path):
    lines = [
        '\ufeff"LocationID","Borough","Zone","another_name"',
        '2," North ","The ""Dune"", east",N/A',
        '1,"","Two\nlines",\\',
        "NA,#N/A,,x",
    ]
    (tmp_path / "lookup.csv").write_bytes("\r\n".join(lines).encode())
    assert collect_rows(read_zones(spark, str(tmp_path / "lookup.csv"))) == [
        (2, 2, " North ", 'The "Dune", east', "N/A"),
        (3, 1, None, "Two\nlines", "\\"),
        (4, None, "#N/A", None, "x"),
    ]


def test_read_zones_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "lookup.csv").write_text("Zone,LocationID,Borough\nAlder,1,North\n")
    zones = read_zones(spark, str(tmp_path / "lookup.csv"))
    assert collect_rows(zones) == [(2, 1, "North", "Alder", None)]


# Synthetic examples of what a failed download might leave at the lookup path.
@pytest.mark.parametrize("content", ["<html>Closed for upkeep</html>", ""])
def test_read_zones_rejects_invalid_lookup_file(spark, tmp_path, content):
    (tmp_path / "lookup.csv").write_text(content)
    with pytest.raises(InvalidLookupError, match="LocationID"):
        read_zones(spark, str(tmp_path / "lookup.csv"))


def test_list_files_includes_empty_files_and_is_case_sensitive(spark, tmp_path):
    for name, text in {"b (1).txt": "12", "a.txt": "", "C.TXT": "1"}.items():
        (tmp_path / name).write_text(text)
    (tmp_path / "folder.txt").mkdir()
    entries = filesystem.list_files(spark, str(tmp_path), "*.txt")
    assert [(e.file_name, e.size_bytes) for e in entries] == [
        ("a.txt", 0),
        ("b (1).txt", 2),
    ]
    assert filesystem.list_files(spark, str(tmp_path / "absent")) == []


def test_replace_where_clears_matching_partitions_without_new_rows(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path / "table"), CELL_SCHEMA, ["row", "column"]
    )
    assert table.read().isEmpty()
    initial_rows = [(1, "a", "x"), (2, None, "x"), (3, "../it's", "x"), (4, "a", "y")]
    table.replace_partitions(create_df(spark, initial_rows, CELL_SCHEMA))
    unaffected_mtimes = get_data_file_mtimes(tmp_path / "table" / "row=a" / "column=y")

    replacement_df = create_df(spark, [(5, "a", "x"), (6, "b", "x")], CELL_SCHEMA)
    table.replace_where(
        build_partition_filter(replacement_df, "column"), replacement_df
    )

    assert_rows_equal(table.read(), [(4, "a", "y"), (5, "a", "x"), (6, "b", "x")])
    assert (
        unaffected_mtimes
        and unaffected_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    )


def test_initial_load_reruns_only_if_incomplete(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path / "table"), CELL_SCHEMA, ["row"])
    df = create_df(spark, [(1, "a", "x"), (2, "b", "x")], CELL_SCHEMA)
    table.replace_partitions(df.filter("value = 1"))
    assert table.load_once(df)
    assert not table.load_once(df.withColumn("value", lit(0).cast("long")))
    assert_rows_equal(table.read(), collect_rows(df))


def test_initial_load_does_not_write_into_another_table(spark, tmp_path):
    df = create_df(spark, [(1, "a", "x")], CELL_SCHEMA)
    pq.write_table(df.toArrow(), tmp_path / "input.parquet")
    with pytest.raises(FileExistsError):
        PartitionedTable(spark, str(tmp_path), CELL_SCHEMA, ["row"]).load_once(df)
    assert [path.name for path in tmp_path.iterdir()] == ["input.parquet"]


def test_temporary_stage_deletes_only_its_own_table(spark):
    staged_df = workspace.stage(spark.range(3))
    with workspace.temporary_stage(staged_df) as temp_df:
        file, *_ = temp_df.inputFiles()
        assert temp_df.count() == 3
    assert not filesystem.exists(spark, file) and staged_df.count() == 3


def test_staging_uses_configured_checkpoint_dir(spark):
    file, *_ = workspace.stage(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def make_session_without_shared_dir(master: str) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_shared_dir_falls_back_to_temp_dir_only_in_local_mode():
    local_session = make_session_without_shared_dir("local[2]")
    assert workspace.get_shared_dir(local_session) == workspace.get_shared_dir(
        local_session
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_session_without_shared_dir("yarn"))
