"""Test file ingestion and inspection using local directories and mocked HTTP responses."""

import io
from pathlib import Path
from urllib.error import HTTPError, URLError

import pyarrow as pa
import pytest

from ridetally.ingest import inspection, landing, manifest, transfer
from ridetally.sources.trips import NoTripFilesError
from tests.support import assert_rows_equal, collect_rows, make_trip, write_month

LOOKUP_FILENAME = "taxi_zone_lookup.csv"
LOOKUP_CSV = (
    b'LocationID,Borough,Zone,zone_note\n1,North,"Two\nlines",x\n\n1,South,Later,x\n'
)
# Synthetic error page that a publisher might serve instead of the requested file.
ERROR_PAGE = b"<html>Closed for upkeep</html>"
MONTHS = ["2020-11", "2020-12", "2021-01", "2021-02"]
URL = "https://files.example/lookup.csv"


def name_of(month: str) -> str:
    return f"fhvhv_tripdata_{month}.parquet"


def read_files(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in directory.iterdir() if path.is_file()
    }


def get_file_stats(directory: Path) -> dict[str, tuple]:
    files = [path for path in directory.iterdir() if path.is_file()]
    return {path.name: (path.stat().st_ino, path.stat().st_mtime_ns) for path in files}


@pytest.fixture
def source(tmp_path) -> Path:
    source_dir = tmp_path / "the source"
    for count, month in enumerate(MONTHS):
        write_month(source_dir, month, [make_trip()] * count)
    (source_dir / LOOKUP_FILENAME).write_bytes(LOOKUP_CSV)
    return source_dir


@pytest.fixture
def publisher(source) -> manifest.Publisher:
    return manifest.Publisher(source.as_uri(), (source / LOOKUP_FILENAME).as_uri())


@pytest.fixture
def target(tmp_path) -> Path:
    return tmp_path / "lake" / "landing zone"


def land(spark, publisher, target) -> landing.Landing:
    return landing.land_months(spark, publisher, str(target), MONTHS[0], MONTHS[-1])


def get_status_by_month(log_df) -> dict[str | None, str]:
    return dict(collect_rows(log_df.select("source_month", "status")))


def test_landing_copies_all_files_and_skips_them_on_rerun(
    spark, source, publisher, target
):
    first_run = land(spark, publisher, target)
    assert read_files(target) == read_files(source)
    assert_rows_equal(
        first_run.log.select("source_month", "status", "row_count"),
        [
            (None, "fetched", 2),
            *((month, "fetched", n) for n, month in enumerate(MONTHS)),
        ],
    )
    file_rows = collect_rows(
        first_run.trip_files.select("position", "source_month", "file_count")
    )
    assert file_rows == [(n, month, 4) for n, month in enumerate(MONTHS, start=1)]

    stats_before = get_file_stats(target)
    assert set(get_status_by_month(land(spark, publisher, target).log).values()) == {
        "skipped"
    }
    assert set(get_status_by_month(first_run.log).values()) == {"fetched"}
    assert get_file_stats(target) == stats_before


def test_landing_replaces_corrupt_files_and_resumes_after_failure(
    spark, source, publisher, target
):
    intact, truncated, empty, unavailable = map(name_of, MONTHS)
    source_files = read_files(source)
    target.mkdir(parents=True)
    (target / intact).write_bytes(source_files[intact])
    (target / truncated).write_bytes(source_files[truncated][:500])
    (target / empty).touch()
    (target / f"{unavailable}.part").write_bytes(source_files[unavailable][:100])
    (source / unavailable).rename(source / "not yet")
    stats_before = get_file_stats(target)

    with pytest.raises(
        landing.LandingError, match=f"1 file.* {unavailable}"
    ) as exc_info:
        land(spark, publisher, target)

    expected_statuses = ["skipped", "fetched", "fetched", "failed"]
    assert get_status_by_month(exc_info.value.log) == {
        None: "fetched",
        **dict(zip(MONTHS, expected_statuses)),
    }
    assert not (target / unavailable).exists()

    (source / "not yet").rename(source / unavailable)
    second_run = land(spark, publisher, target)
    assert [
        month
        for month, status in get_status_by_month(second_run.log).items()
        if status != "skipped"
    ] == [MONTHS[-1]]
    assert read_files(target) == source_files | {
        f"{unavailable}.part": source_files[unavailable][:100]
    }
    assert get_file_stats(target)[intact] == stats_before[intact]
    assert second_run.trip_files.count() == 4


def test_corrupt_file_with_matching_size_is_refetched(spark, source, publisher, target):
    name = name_of(MONTHS[1])
    target.mkdir(parents=True)
    (target / name).write_bytes(bytes(len(read_files(source)[name])))
    land(spark, publisher, target)
    assert read_files(target) == read_files(source)


def test_dry_run_does_not_fetch_files(spark, source, publisher, target):
    manifest_df = manifest.expected_files(spark, publisher, "2021-02", "2021-03")
    assert_rows_equal(
        landing.plan_landing(manifest_df, str(target)).drop("file_name", "url"),
        [
            (None, "missing", len(LOOKUP_CSV)),
            ("2021-02", "missing", len(read_files(source)[name_of("2021-02")])),
            ("2021-03", "unpublished", 0),
        ],
    )
    assert not target.exists()


def test_land_and_report_is_idempotent(spark, publisher, target):
    def run_pipeline():
        return landing.land_and_report(
            spark, publisher, str(target), MONTHS[0], MONTHS[-1]
        )

    run_pipeline()
    stats_before = get_file_stats(target)
    report = run_pipeline()
    assert get_file_stats(target) == stats_before
    assert collect_rows(report.summary) == [("North", 6, 10.0)]
    assert collect_rows(report.top_zones) == [("North", "Two\nlines", 6, 1)]


def test_ensure_lookup_fetches_missing_file_and_rejects_error_page(
    spark, source, target
):
    path = target / "zones.csv"
    (source / "page.html").write_bytes(ERROR_PAGE)
    with pytest.raises(landing.LandingError, match="header"):
        landing.ensure_lookup(spark, str(source / "page.html"), str(path))
    assert read_files(target) == {}

    landing.ensure_lookup(spark, str(source / LOOKUP_FILENAME), str(path))
    landing.ensure_lookup(spark, str(source / "never asked for"), str(path))
    assert read_files(target) == {"zones.csv": LOOKUP_CSV}


@pytest.mark.parametrize(
    "months", [("2021-13", "2022-01"), ("2021-1", "2021-2"), ("2022-02", "2022-01")]
)
def test_invalid_month_range_is_rejected(spark, publisher, months):
    with pytest.raises(ValueError, match="YYYY-MM"):
        manifest.expected_files(spark, publisher, *months)


class FakeResponse(io.BytesIO):
    def __init__(
        self, body: bytes, content_length: int | None = None, status: int = 200
    ):
        super().__init__(body)
        self.status = status
        self.headers = (
            {} if content_length is None else {"Content-Length": str(content_length)}
        )


def make_http_error(status: int) -> HTTPError:
    return HTTPError(URL, status, "made up", {}, None)


@pytest.fixture
def answers(monkeypatch) -> list:
    """Mock urlopen with a queue of responses to return or exceptions to raise."""
    queue = []

    def fake_urlopen(_request, timeout):
        assert timeout
        response = queue.pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    monkeypatch.setattr(transfer.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(transfer, "RETRY_PAUSES_SECONDS", (0, 0))
    return queue


def test_http_downloads_retry_transient_errors(answers, tmp_path):
    answers += [
        make_http_error(503),
        FakeResponse(LOOKUP_CSV[:40], len(LOOKUP_CSV)),
        FakeResponse(LOOKUP_CSV),
    ]
    assert transfer.download(URL, str(tmp_path / LOOKUP_FILENAME)) == (
        2,
        len(LOOKUP_CSV),
    )
    assert read_files(tmp_path) == {LOOKUP_FILENAME: LOOKUP_CSV}


@pytest.mark.parametrize("name", [LOOKUP_FILENAME, name_of("2021-01")])
def test_failed_http_downloads_leave_no_partial_files(answers, tmp_path, name):
    for responses in (
        [make_http_error(404)],
        [FakeResponse(ERROR_PAGE)],
        [FakeResponse(b"")],
        [
            FakeResponse(LOOKUP_CSV, status=206),
            URLError("no route"),
            make_http_error(500),
        ],
    ):
        answers += responses
        with pytest.raises(OSError):
            transfer.download(URL, str(tmp_path / name))
        assert answers == [] and read_files(tmp_path) == {}


def test_probe_reports_unavailable_only_on_definitive_response(answers):
    answers += [FakeResponse(b"", 12), FakeResponse(b"")]
    answers += [make_http_error(405), URLError("no route"), make_http_error(404)]
    results = [transfer.probe(URL) for _ in range(5)]
    assert results == [
        (True, 12),
        (True, None),
        (True, None),
        (True, None),
        (False, None),
    ]


def test_profile_reports_schema_drift_missing_columns_and_corrupt_files(
    spark, tmp_path
):
    legacy_columns = {
        "PULocationID": pa.array([7, 7], pa.int32()),
        "tips": [0.0, 1.0],
        "legacy": [True] * 2,
    }
    write_month(tmp_path, "2020-01", pa.table(legacy_columns))
    write_month(tmp_path, "2020-02", []).write_bytes(b"PAR1")
    write_month(tmp_path, "2021-05", [make_trip()])

    profile_rows = collect_rows(inspection.profile_files(spark, str(tmp_path)))

    column_profiles = {
        (file_name[15:22], column): tuple(metadata)
        for file_name, column, *metadata in profile_rows
    }
    assert len(profile_rows) == len(column_profiles) == 3 * 22 + 1
    assert column_profiles["2020-01", "pulocationid"] == (2, 3, "int", True)
    assert column_profiles["2020-01", "tips"] == (2, 3, "double", False)
    assert column_profiles["2020-01", "airport_fee"] == (2, 3, None, True)
    assert column_profiles["2020-01", "legacy"] == (2, 3, "bool", True)
    assert column_profiles["2020-02", "tips"] == (None, None, None, True)
    assert column_profiles["2021-05", "pickup_datetime"] == (1, 22, "timestamp", False)
    with pytest.raises(NoTripFilesError):
        inspection.profile_files(spark, str(tmp_path / "absent"))


def test_truncated_lookup_is_refetched(spark, source, target):
    target.mkdir(parents=True, exist_ok=True)
    (target / "zones.csv").write_bytes(LOOKUP_CSV[:-6])
    landing.ensure_lookup(
        spark, str(source / LOOKUP_FILENAME), str(target / "zones.csv")
    )
    assert read_files(target) == {"zones.csv": LOOKUP_CSV}
