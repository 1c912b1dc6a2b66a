"""Tests for table maintenance under reruns, interrupted writes and out-of-order updates."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from ridetally.maintenance import (
    incremental_report,
    queries,
    trip_table,
    zone_changes,
)
from ridetally.quality import quarantine
from ridetally.schemas import (
    TRIP_UPDATES_SCHEMA,
    TRIPS_SCHEMA,
    ZONE_CHANGES_SCHEMA,
    ZONES_SCHEMA,
)
from ridetally.sources import filesystem
from ridetally.sources.folder import DataFolder
from tests.support import (
    assert_matches_definition,
    assert_rows_equal,
    get_data_file_mtimes,
    create_df,
    collect_rows,
    make_trip,
    write_tables,
    make_zone_rows,
)

ZONE_LOOKUP = make_zone_rows((1, "North", "Alder", "x"), (2, "South", "Birch", "x"))


@pytest.mark.parametrize(
    "job",
    [
        queries.merge_trip_updates,
        queries.refresh_report_incrementally,
        queries.upsert_zone_lookup,
    ],
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run_rows = collect_rows(job(spark, awkward_dir, str(tmp_path)))
    assert_rows_equal(job(spark, awkward_dir, str(tmp_path)), first_run_rows)


def test_merge_preserves_other_partitions_and_recovers_from_partial_write(
    spark, tmp_path
):
    output_dir = str(tmp_path)
    initial_df = create_df(
        spark, [make_trip(month="2021-01"), make_trip(month="2021-02")]
    )
    trip_table.write_initial_load(initial_df, output_dir)
    january_mtimes = get_data_file_mtimes(
        tmp_path / "trips.parquet" / "source_month=2021-01"
    )
    updates = [
        make_trip(fare=fare, month="2021-02", edition=3) for fare in (1.0, 2.0, -3.0)
    ]
    # Simulate an interrupted write that leaves only part of the new edition.
    trip_table.trip_table(spark, output_dir).replace_partitions(
        create_df(spark, updates[:1], TRIP_UPDATES_SCHEMA)
    )

    merge_result = trip_table.merge_updates(
        create_df(spark, updates, TRIP_UPDATES_SCHEMA), output_dir
    )

    assert_rows_equal(
        merge_result,
        [("2021-01", 1, "kept", 1, 1, 10.0), ("2021-02", 3, "replaced", 3, 2, 3.0)],
    )
    assert (
        january_mtimes
        and january_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    )
    assert (
        DataFolder(spark, output_dir).trips().filter("source_month = '2021-02'").count()
        == 3
    )

    stale_df = create_df(
        spark, [make_trip(month="2021-02", edition=2)], TRIP_UPDATES_SCHEMA
    )
    assert ("2021-02", 3, "kept", 3, 2, 3.0) in collect_rows(
        trip_table.merge_updates(stale_df, output_dir)
    )


def test_incremental_refresh_does_not_reread_initial_load(spark, tmp_path):
    trips = [make_trip(1, month="2021-01"), make_trip(2, month="2021-02")]
    data_dir = write_tables(tmp_path / "data", trips=trips, zones=ZONE_LOOKUP)
    data = DataFolder(spark, data_dir)
    output_dir = str(tmp_path / "out")
    incremental_report.initialise_report(data.trips(), data.zones(), output_dir)
    assert (
        pq.read_table(tmp_path / "out/processed/agg_per_borough.parquet").num_rows == 2
    )

    updates = [make_trip(1, fare=20.0, month="2021-02", edition=2)]
    write_tables(tmp_path / "data", trip_updates=updates, zones=ZONE_LOOKUP)
    # Corrupt the file deliberately so that any attempt to read it fails.
    (tmp_path / "data" / "trips.parquet").write_text("unreadable")

    assert_rows_equal(
        queries.refresh_report_incrementally(spark, data_dir, output_dir),
        [
            ("summary", "North", None, 2, 15.0, None),
            ("top_zones", "North", "Alder", 2, None, 1),
        ],
    )


def test_out_of_order_zone_change_batches_produce_same_lookup(
    spark, awkward_dir, tmp_path
):
    data = DataFolder(spark, awkward_dir)
    output_dir = str(tmp_path)
    changes = data.table("zone_changes")
    zone_changes.initialise_lookup(data.zones(), output_dir)
    recent_filter = "effective_at > TIMESTAMP_NTZ '2021-02-01 00:00:00'"
    for batch_filter in (recent_filter, f"({recent_filter}) IS NOT TRUE"):
        zone_changes.apply_changes(changes.filter(batch_filter), output_dir)

    lookup_df = zone_changes.read_lookup(spark, output_dir)
    assert_matches_definition(lookup_df, "upsert_zone_lookup", awkward_dir)
    paths = [
        zone_changes.version_path(output_dir, n, zone_changes.INVALID_CHANGES_TABLE)
        for n in (1, 2)
    ]
    invalid_count = sum(pq.read_table(path).num_rows for path in paths)
    assert (
        0
        < invalid_count
        == changes.count() - zone_changes.filter_valid_changes(changes).count()
    )


def test_interrupted_upsert_keeps_previous_lookup_version(spark, tmp_path, monkeypatch):
    output_dir = str(tmp_path)
    deletion_df = create_df(
        spark, [(1, datetime(2021, 1, 1), 2, None, None, True)], ZONE_CHANGES_SCHEMA
    )
    with pytest.raises(FileNotFoundError, match="No stored lookup"):
        zone_changes.apply_changes(deletion_df, output_dir)
    zone_changes.initialise_lookup(
        create_df(spark, ZONE_LOOKUP, ZONES_SCHEMA), output_dir
    )

    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "touch", lambda *_: None)
        zone_changes.apply_changes(deletion_df, output_dir)
    assert zone_changes.read_lookup(spark, output_dir).count() == 2

    zone_changes.apply_changes(deletion_df, output_dir)
    assert collect_rows(zone_changes.read_lookup(spark, output_dir)) == [
        (1, "North", "Alder", None)
    ]


def test_quarantine_rerun_writes_each_row_to_exactly_one_table(
    spark, awkward_dir, tmp_path
):
    trips = DataFolder(spark, awkward_dir).trips()
    quarantine.quarantine_trips(
        create_df(spark, [make_trip(), make_trip(fare=0.0)]), str(tmp_path)
    )
    quarantine.quarantine_trips(trips, str(tmp_path))
    table_paths = [
        f"{tmp_path}/{t}" for t in (quarantine.VALID_TABLE, quarantine.QUARANTINE_TABLE)
    ]
    assert_rows_equal(
        spark.read.schema(TRIPS_SCHEMA).parquet(*table_paths), collect_rows(trips)
    )
