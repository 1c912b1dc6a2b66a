"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from collections import Counter
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from ridetally.catalog import named_queries
from ridetally.maintenance.editions import filter_by_editions
from ridetally.operators import joins, sieve
from ridetally.plans import report, rules
from ridetally.schemas import TRIPS_SCHEMA
from ridetally.sources.folder import DataFolder
from ridetally.sources.trips import read_trips
from tests import awkward
from tests.support import (
    create_arrow_table,
    assert_matches_definition,
    get_data_file_mtimes,
    make_trip,
    write_month,
    write_tables,
)

QUERIES = named_queries()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def find_trip_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan parquet .*/trips\.parquet.*", plan)


@contextmanager
def configured(spark, settings: dict):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark):
    """Disable auto-broadcast, which would broadcast small test tables even without a hint."""
    plan_settings = {"spark.sql.maxMetadataStringLength": 2000}
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, **plan_settings}
    ):
        yield


@pytest.fixture(scope="module")
def hot_dir(tmp_path_factory) -> str:
    """Write a skewed, multi-file dataset in which most rows are duplicates of one trip."""
    data_dir = tmp_path_factory.mktemp("hot")
    tables = awkward.generate_tables()
    write_tables(data_dir, **tables)
    trips_path = data_dir / "trips.parquet"
    trips_path.unlink()
    trips = create_arrow_table(tables["trips"] + [make_trip()] * 20_000, TRIPS_SCHEMA)
    pq.write_to_dataset(trips, trips_path, max_rows_per_file=6000, row_group_size=6000)
    return str(data_dir)


@pytest.mark.parametrize("preset", rules.PRESETS)
def test_report_scans_once_with_column_pruning_and_filter_pushdown(
    spark, sample_dir, preset
):
    data = DataFolder(spark, sample_dir)
    plan = get_executed_plan(
        report.top_zones(data.trips(), data.zones(), rules.PRESETS[preset])
    )
    (scan,) = find_trip_scans(plan)
    assert (
        "struct<pulocationid:bigint,dolocationid:bigint,base_passenger_fare:double>"
        in scan
    )
    assert (
        "GreaterThan(base_passenger_fare,0.0)" in scan
        and "IsNotNull(dolocationid)" in scan
    )
    assert "HashAggregate(keys=[pulocationid" in plan
    assert "WindowGroupLimit" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "audit_lookup_coverage",
        "borough_flow_matrix",
        "check_trip_consistency",
        "fare_percentiles",
        "fit_fare_rates",
        "forecast_borough_demand",
        "minimum_vehicle_tours",
        "monthly_top_zones",
        "operator_market_share",
        "peak_concurrent_trips",
        "pickup_wait_times",
        "summary_as_of_pickup",
    ],
)
def test_trips_are_scanned_once_and_aggregated_before_any_shuffle(
    spark, awkward_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir))
    (scan,) = find_trip_scans(plan)
    first_stage = plan[: plan.index(scan)].rpartition("Exchange")[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage
    assert not re.search("SinglePartition|NestedLoop|Cartesian|Python", plan)


@pytest.mark.parametrize("column", ["source_month", "tips"])
def test_read_trips_does_not_generate_row_index(spark, tmp_path, column):
    write_month(tmp_path, "2021-01", [make_trip()])
    assert "row_index" not in get_executed_plan(
        read_trips(spark, str(tmp_path)).select(column)
    )


def test_enrichment_does_not_shuffle_trips(spark, sample_dir):
    plan = get_executed_plan(QUERIES["enrich_trips"](spark, sample_dir))
    assert "Exchange" not in plan[: plan.index(find_trip_scans(plan)[0])]


def test_unused_timestamp_columns_are_pruned(spark, sample_dir):
    (scan,) = find_trip_scans(
        get_executed_plan(QUERIES["audit_lookup_coverage"](spark, sample_dir))
    )
    assert "datetime" not in scan


@pytest.mark.parametrize(
    "name",
    [
        "enrich_trips",
        "fare_outliers",
        "fares_by_distance_band",
        "summary_as_of_pickup",
    ],
)
def test_skew_join_splits_hot_keys_above_broadcast_limit(
    spark, hot_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    with configured(
        spark,
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 100,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 100,
        },
    ):
        result = QUERIES[name](spark, hot_dir)
        plan = get_executed_plan(result)
    assert "skew=true" in plan and "Broadcast" not in plan
    assert_matches_definition(result, name, hot_dir)


@pytest.mark.parametrize(
    "name", ["find_duplicate_trips", "duplicate_overcount_by_borough"]
)
def test_duplicate_candidates_above_broadcast_limit_are_found_without_shuffle(
    spark, hot_dir, monkeypatch, name
):
    """Results stay correct even when the candidate prefilter is severely undersized."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(sieve, "WORD_BITS", 1)
    result = QUERIES[name](spark, hot_dir)
    plan = get_executed_plan(result)
    (scan,) = find_trip_scans(plan)
    first_stage = plan[: plan.index(scan)].rpartition("Exchange")[2]
    assert "BroadcastHashJoin" in first_stage and "HashAggregate" in first_stage
    assert_matches_definition(result, name, hot_dir)


def test_dedup_stream_limits_files_per_partition(
    spark, sample_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        QUERIES["stream_dedup_trips"](spark, sample_dir, str(tmp_path))
    file_counts = Counter(
        path.parent
        for path in get_data_file_mtimes(tmp_path / "distinct_trips.parquet")
    )
    assert max(file_counts.values()) <= 2


def test_edition_filter_is_pushed_down(spark, sample_dir):
    updates = DataFolder(spark, sample_dir).table("trip_updates")
    plan = get_executed_plan(filter_by_editions(updates, {"2021-03": 3}))
    assert "EqualTo(edition,3)" in plan and "EqualTo(source_month,2021-03)" in plan
