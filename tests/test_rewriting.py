"""Tests that relabelling rewrites only affected partitions and recovers from interrupted writes."""

import random
from datetime import datetime

import pytest

from ridetally.maintenance import relabelling
from ridetally.operators.lookup import enrich_trips
from ridetally.schemas import TRIPS_SCHEMA, ZONE_CHANGES_SCHEMA, ZONES_SCHEMA
from ridetally.sources.sinks import PartitionedTable
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    create_df,
    make_trip,
    make_zone_rows,
)


def run_with_interrupted_write(job) -> None:
    """Run a job and interrupt its first write after a single row is written."""
    original_replace = PartitionedTable.replace_partitions

    def write_one_row_and_fail(table, df):
        original_replace(table, df.limit(1))
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace_partitions", write_one_row_and_fail)
        job()


def test_relabelling_rewrites_only_partitions_with_changed_labels(spark, tmp_path):
    zones = create_df(
        spark,
        make_zone_rows((1, "N", "Alder", "x"), (2, "S", "Birch", "x")),
        ZONES_SCHEMA,
    )
    changes = create_df(
        spark, [(1, datetime(2021, 2, 10), 2, "S", "Beech", False)], ZONE_CHANGES_SCHEMA
    )
    dropoff_times = [
        datetime(2021, 1, 20),
        datetime(2021, 2, 9),
        datetime(2021, 2, 10),
        datetime(2021, 2, 10),
    ]
    trips = create_df(
        spark,
        [make_trip(month=f"{ts:%Y-%m}", dropoff_datetime=ts) for ts in dropoff_times],
    )
    table = relabelling.labelled_table(spark, str(tmp_path))
    table.load_once(enrich_trips(trips, zones))
    january_mtimes = get_data_file_mtimes(f"{table.path}/source_month=2021-01")

    run_with_interrupted_write(lambda: relabelling.relabel_trips(table, zones, changes))
    relabelling.relabel_trips(table, zones, changes)

    labels = table.read().select("dropoff_datetime", "pickup_zone", "dropoff_zone")
    assert_rows_equal(
        labels, zip(dropoff_times, ["Alder"] * 4, ["Birch", "Birch", "Beech", "Beech"])
    )
    relabelled_mtimes = get_data_file_mtimes(table.path)
    assert january_mtimes and january_mtimes.items() <= relabelled_mtimes.items()
    relabelling.relabel_trips(table, zones, changes)
    assert get_data_file_mtimes(table.path) == relabelled_mtimes


def test_relabelling_preserves_extra_columns(spark, tmp_path):
    zones = create_df(spark, make_zone_rows((1, "N", "Alder", "x")), ZONES_SCHEMA)
    changes = create_df(
        spark, [(1, datetime(2021, 1, 1), 1, "N", "Aspen", False)], ZONE_CHANGES_SCHEMA
    )
    trips = enrich_trips(
        create_df(spark, [make_trip(pickup_datetime=datetime(2021, 1, 2))]), zones
    )
    table = relabelling.labelled_table(spark, str(tmp_path))
    trips.selectExpr("*", "'checked' AS note").write.partitionBy(
        "source_month"
    ).parquet(table.path)

    relabelling.relabel_trips(table, zones, changes)

    relabelled_df = spark.read.parquet(table.path)
    assert_rows_equal(
        relabelled_df.select("pickup_zone", "note"), [("Aspen", "checked")]
    )
