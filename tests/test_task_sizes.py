"""Data per task stays bounded even if session settings would put the whole table in one task."""

from datetime import datetime

import pytest
from pyspark.sql.functions import broadcast, col, concat, sha2, spark_partition_id

from ridetally.maintenance import relabelling
from ridetally.operators.lookup import enrich_trips
from ridetally.quality.file_checks import profile_columns
from ridetally.schemas import MONTH, ZONE_CHANGES_SCHEMA, ZONES_SCHEMA
from ridetally.task_sizes import limit_scan_partition_size
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    create_df,
    make_trip,
    make_zone_rows,
)

MIB = 1024 * 1024
NUM_ROWS = 100_000
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def session(spark):
    """Return a Spark session configured to use as few partitions as possible."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", 0)
    return session


@pytest.fixture(scope="module")
def large_month(spark, tmp_path_factory) -> str:
    """Write about 100 MB of trips with long, unique, synthetic base codes and return the path."""
    path = str(tmp_path_factory.mktemp("large") / "trips.parquet")
    base_code = concat(
        *(sha2((col("id") * 8 + i).cast("string"), 512) for i in range(8))
    )
    template_df = create_df(spark, [make_trip(pickup_datetime=datetime(2021, 1, 2))])
    trips_df = (
        spark.range(NUM_ROWS)
        .crossJoin(broadcast(template_df))
        .withColumn("dispatching_base_num", base_code)
    )
    trips_df.drop("id").write.option("parquet.block.size", 2 * MIB).parquet(path)
    return path


def test_load_and_relabel_split_month_sort_across_tasks(session, large_month, tmp_path):
    """Each task writes its sorted rows to one file, so file size is a proxy for task size."""
    zones_df = create_df(session, make_zone_rows((1, "N", "Alder", "x")), ZONES_SCHEMA)
    changes_df = create_df(
        session,
        [(1, datetime(2021, 1, 1), 1, "N", "Aspen", False)],
        ZONE_CHANGES_SCHEMA,
    )
    table = relabelling.labelled_table(session, str(tmp_path))

    def get_max_file_size() -> int:
        return max(path.stat().st_size for path in get_data_file_mtimes(table.path))

    table.load_once(enrich_trips(session.read.parquet(large_month), zones_df))
    assert get_max_file_size() < 48 * MIB
    relabelling.relabel_trips(table, zones_df, changes_df)
    assert get_max_file_size() < 48 * MIB
    assert_rows_equal(
        table.read().groupBy("pickup_zone").count(), [("Aspen", NUM_ROWS)]
    )


def test_distinct_count_is_partitioned_before_and_after_shuffle(session, large_month):
    scan_task = spark_partition_id().cast("string").alias("scan_task")
    trips_df = session.read.parquet(large_month).select(
        MONTH, "dispatching_base_num", scan_task
    )
    tracker = session.sparkContext.statusTracker()
    original_conf = session.conf.getAll
    previous_job_ids = set(tracker.getJobIdsForGroup())

    distinct_counts = dict(
        profile_columns(trips_df).select("column_name", "distinct_count").collect()
    )

    assert (
        distinct_counts["dispatching_base_num"] == NUM_ROWS
        and distinct_counts["scan_task"] >= 6
    )
    job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    stages = filter(None, map(tracker.getStageInfo, stage_ids))
    assert sum(stage.numCompletedTasks >= 6 for stage in stages) >= 2
    assert session.conf.getAll == original_conf


@pytest.mark.parametrize(
    "own, inside", [(None, 32 * MIB), ("1GB", 32 * MIB), ("16m", 16 * MIB)]
)
def test_applies_smaller_limit_and_restores_config_on_failure(session, own, inside):
    if own:
        session.conf.set(MAX_PARTITION_BYTES_SETTING, own)
    with pytest.raises(InterruptedError), limit_scan_partition_size(session):
        assert session.conf.get(MAX_PARTITION_BYTES_SETTING) == str(inside)
        raise InterruptedError
    assert session.conf.get(MAX_PARTITION_BYTES_SETTING, None) == own


def test_overlapping_contexts_can_exit_in_any_order(session):
    first_ctx = limit_scan_partition_size(session, MIB)
    second_ctx = limit_scan_partition_size(session, 2 * MIB)
    first_ctx.__enter__()
    with second_ctx:
        assert session.conf.get(MAX_PARTITION_BYTES_SETTING) == str(MIB)
        first_ctx.__exit__(None, None, None)
        assert session.conf.get(MAX_PARTITION_BYTES_SETTING) == str(2 * MIB)
    assert session.conf.get(MAX_PARTITION_BYTES_SETTING, None) is None
