"""Streams give the batch answer whatever the batches, their order and the stops in between."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridetally.schemas import TRIPS_SCHEMA, ZONE_CHANGES_SCHEMA
from ridetally.sources.sinks import PartitionedTable
from ridetally.sources.trips import stream_trips
from ridetally.streaming import bursts, dedup, enrich, queries
from ridetally.streaming.runner import run_streams
from tests.support import (
    create_arrow_table,
    assert_matches_definition,
    assert_rows_equal,
    get_data_file_mtimes,
    collect_rows,
    make_trip,
    write_month,
)

STREAMING_QUERIES = [
    queries.stream_trip_report,
    queries.stream_enrich_trips,
    queries.stream_hourly_pickups,
    queries.stream_dedup_trips,
    queries.stream_pickup_bursts,
    queries.stream_latest_editions,
]
NUM_BATCHES = 3


class IncrementalSource:
    """A data folder into which the rows of another arrive in instalments."""

    def __init__(self, source: str, folder: Path):
        self.source = Path(source)
        self.data = folder / "data"
        self.output = folder / "output"
        self.data.mkdir()
        (self.data / "zones.parquet").write_bytes(
            (self.source / "zones.parquet").read_bytes()
        )

    def deliver(self, number: int) -> None:
        for name in ("trips.parquet", "trip_updates.parquet"):
            rows = pq.read_table(self.source / name)
            (self.data / name).mkdir(exist_ok=True)
            pq.write_table(
                rows[number::NUM_BATCHES], self.data / name / f"{number}.parquet"
            )

    def run(self, spark, stream):
        return stream(spark, str(self.data), str(self.output))

    def forget_that_batch_finished(self, number: int) -> None:
        """The state after a stop between a batch's last write and Spark's record of it."""
        commit_logs = list(self.output.rglob("commits"))
        assert commit_logs
        for log in commit_logs:
            (log / str(number)).unlink()
            (log / f".{number}.crc").unlink()


@pytest.mark.parametrize("stream", STREAMING_QUERIES)
def test_restarts_and_a_repeated_batch_give_the_batch_answer(
    spark, awkward_dir, tmp_path, stream
):
    feed = IncrementalSource(awkward_dir, tmp_path)
    for number in (0, 1):
        feed.deliver(number)
        feed.run(spark, stream)
    feed.forget_that_batch_finished(1)
    feed.deliver(2)

    assert_matches_definition(feed.run(spark, stream), stream.__name__, awkward_dir)
    if stream is queries.stream_enrich_trips:
        good = enrich.read_enriched(spark, str(feed.output)).select(*TRIPS_SCHEMA.names)
        bad = enrich.read_quarantine(spark, str(feed.output)).select(
            *TRIPS_SCHEMA.names
        )
        assert_rows_equal(
            good.union(bad), collect_rows(pq.read_table(feed.source / "trips.parquet"))
        )


@pytest.mark.parametrize("stream", STREAMING_QUERIES[2:])
def test_a_stop_with_partitions_half_replaced_loses_nothing(
    spark, awkward_dir, tmp_path, monkeypatch, stream
):
    replace_partitions = PartitionedTable.replace_partitions

    def stop_midway(table, rows):
        replace_partitions(table, rows.limit(5))
        raise RuntimeError("made-up stop")

    feed = IncrementalSource(awkward_dir, tmp_path)
    feed.deliver(2)
    feed.run(spark, stream)
    feed.deliver(0)
    feed.deliver(1)
    with monkeypatch.context() as stopped:
        stopped.setattr(PartitionedTable, "replace_partitions", stop_midway)
        with pytest.raises(StreamingQueryException, match="made-up stop"):
            feed.run(spark, stream)

    assert_matches_definition(feed.run(spark, stream), stream.__name__, awkward_dir)


@pytest.mark.parametrize("stream", STREAMING_QUERIES[:3])
def test_streams_label_from_the_csv_file_of_a_landing_folder(spark, tmp_path, stream):
    write_month(
        tmp_path, "2021-01", [make_trip(1, pickup_datetime=datetime(2021, 1, 1))]
    )
    lookup = "LocationID,Borough,Zone,zone_note\n1,West,Alder,x\n1,East,Alder,x\n"
    (tmp_path / "taxi_zone_lookup.csv").write_text(lookup)
    result = stream(spark, str(tmp_path), str(tmp_path / "output"))
    assert set(collect_rows(result.select("pickup_borough"))) == {("West",)}


def test_late_trips_join_bursts_across_months(spark, tmp_path):
    midnight = datetime(2021, 2, 1)
    output = tmp_path / "output"

    def at(minutes: int) -> datetime:
        return midnight + timedelta(minutes=minutes)

    def arrive(month: str, *minutes: int):
        write_month(
            tmp_path / "landing",
            month,
            [make_trip(pickup_datetime=at(n)) for n in minutes],
        )
        return queries.stream_pickup_bursts(
            spark, str(tmp_path / "landing"), str(output)
        )

    summer = (1, at(200_000), at(200_000), 1, 10.0)
    assert_rows_equal(
        arrive("2021-01", -10, 10, 20, 30, 200_000),
        [(1, at(-10), at(-10), 1, 10.0), (1, at(10), at(30), 3, 30.0), summer],
    )
    june = get_data_file_mtimes(output / "pickup_bursts.parquet" / "month=2021-06")
    assert_rows_equal(arrive("2021-02", 0), [(1, at(-10), at(30), 5, 50.0), summer])
    assert_rows_equal(arrive("2021-03", 40), [(1, at(-10), at(40), 6, 60.0), summer])
    assert june and june.items() <= get_data_file_mtimes(output).items()


def test_a_backlog_is_worked_off_in_batches(spark, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    write_month(landing, "2021-01", [make_trip(1), make_trip(1), make_trip(None)])
    write_month(landing, "2021-02", [make_trip(None), make_trip(3)])
    (landing / "fhvhv_tripdata_2021-03.parquet.part").write_text("half a file")

    run_streams(
        dedup.dedup_stream(stream_trips(spark, str(landing), batch_bytes=1), output)
    )

    stored = dedup.read_distinct_trips(spark, output)
    assert_rows_equal(stored.select("pulocationid"), [(1,), (None,), (3,)])
    assert ("2021-02", 3) in collect_rows(stored.select("source_month", "pulocationid"))
    assert {path.parent.name for path in get_data_file_mtimes(output)} == {
        "batch_id=0",
        "batch_id=1",
    }


def test_a_stream_that_has_seen_no_file_has_empty_tables(spark, tmp_path):
    output = str(tmp_path / "output")
    run_streams(bursts.burst_stream(stream_trips(spark, str(tmp_path)), output))
    assert bursts.read_bursts(spark, output).isEmpty()


def test_a_running_stream_takes_up_new_files_until_it_is_stopped(spark, tmp_path):
    landing = tmp_path / "landing"
    output = str(tmp_path / "output")
    write_month(
        landing, "2021-01", [make_trip(1, pickup_datetime=datetime(2021, 1, 1))]
    )
    later = write_month(
        tmp_path, "2021-02", [make_trip(2, pickup_datetime=datetime(2021, 2, 1))]
    )

    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            queries.stream_pickup_bursts, spark, str(landing), output, "1 second"
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        (running,) = spark.streams.active
        try:
            running.processAllAvailable()
            later.rename(landing / later.name)
            running.processAllAvailable()
        finally:
            running.stop()

    assert_rows_equal(job.result().select("pulocationid"), [(1,), (2,)])


def test_a_backdated_change_moves_counted_trips_even_across_a_stop(
    spark, tmp_path, monkeypatch
):
    data = tmp_path / "data"
    output = str(tmp_path / "output")
    times = [None, *(datetime(2021, 1, day) for day in (1, 10, 20))]
    write_month(
        data, "2021-01", [make_trip(pickup_datetime=moment) for moment in times]
    )
    (data / "taxi_zone_lookup.csv").write_text(
        "LocationID,Borough,Zone\n1,West,Alder\n"
    )
    (data / "zone_changes.parquet").mkdir()

    def change(number, day, borough):
        row = (number, datetime(2021, 1, day), 1, borough, "Alder", False)
        pq.write_table(
            create_arrow_table([row], ZONE_CHANGES_SCHEMA),
            data / f"zone_changes.parquet/{number}",
        )

    def counts():
        report = queries.stream_report_as_of_pickup(spark, str(data), output)
        return dict(
            report.filter("result = 'summary'")
            .select("pickup_borough", "trip_count")
            .collect()
        )

    assert counts() == {"West": 4}
    change(1, 10, "East")
    assert counts() == {"West": 2, "East": 2}
    change(2, 10, "North")
    change(3, 15, "South")
    write_month(data, "2021-02", [make_trip(pickup_datetime=datetime(2021, 1, 12))])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("ridetally.streaming.dated_report.publish_totals", None)
        counts()
    assert counts() == {"West": 2, "North": 2, "South": 1}
