"""Tests for the report job on a small, hand-checked dataset with different results per preset."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ridetally.plans import report, rules
from ridetally.plans.job import Layout, read_report, report_paths, run_report
from ridetally.sources.folder import DataFolder
from ridetally.sources.trips import NoTripFilesError
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    collect_rows,
    make_trip,
    write_month,
)

LOOKUP_CSV = """LocationID,Borough,Zone,zone_note
1,North,Alder,x
2,North,Birch,x
3,North,Cedar,x
4,North,Dune,x
5,North,Elm,x
6,South,Fjord,x
7,South,Fjord,x
8,South,Grove,
9,N/A,Harbor,x
10,East,Isle,x
10,East,Isle,x
11,East,,x
"""

# (pickup ID, dropoff ID, fare, row count). South's mean fare is exactly 10.125.
TRIPS = [
    (1, 1, 10.0, 4),
    (1, 10, 16.0, 1),
    (2, 1, 10.0, 3),
    (3, 1, 10.0, 2),
    (4, 1, 10.0, 2),
    (5, 1, 10.0, 1),
    (6, 1, 10.0, 2),
    (7, 1, 10.25, 2),
    (8, 1, 10.125, 3),
    (9, 1, 7.0, 1),
    (10, 1, 20.0, 1),
    (11, 1, 30.0, 1),
    (99, 1, 40.0, 1),
    (1, 1, 0.0, 1),
    (1, 1, -5.0, 1),
    (1, 1, None, 1),
    (1, 1, math.nan, 1),
    (None, 1, 10.0, 1),
    (1, None, 10.0, 1),
]

EXPECTED_SUMMARIES = {
    "default": [
        ("North", 13, 10.46),
        ("South", 7, 10.13),
        (None, 2, 35.0),
        ("East", 1, 20.0),
        ("N/A", 1, 7.0),
    ],
    "raw_lookup": [
        ("North", 14, 10.86),
        ("South", 7, 10.13),
        ("East", 3, 23.33),
        (None, 1, 40.0),
        ("N/A", 1, 7.0),
    ],
    "by_location": [("North", 13, 10.46), ("South", 4, 10.12), ("East", 1, 20.0)],
    "raw_matched": [("North", 14, 10.86), ("South", 7, 10.12), ("East", 3, 23.33)],
}

NORTH_RUNNERS_UP = [
    ("North", "Birch", 3, 2),
    ("North", "Cedar", 2, 3),
    ("North", "Dune", 2, 3),
]
SOUTH_RANKINGS = [("South", "Fjord", 4, 1), ("South", "Grove", 3, 2)]
EXPECTED_RANKINGS = {
    "default": [
        (None, None, 2, 1),
        ("East", "Isle", 1, 1),
        ("N/A", "Harbor", 1, 1),
        ("North", "Alder", 5, 1),
        *NORTH_RUNNERS_UP,
        *SOUTH_RANKINGS,
    ],
    "raw_lookup": [
        (None, None, 1, 1),
        ("East", "Isle", 2, 1),
        ("East", None, 1, 2),
        ("N/A", "Harbor", 1, 1),
        ("North", "Alder", 6, 1),
        *NORTH_RUNNERS_UP,
        *SOUTH_RANKINGS,
    ],
    "by_location": [
        ("East", 10, "Isle", "x", 1, 1),
        ("North", 1, "Alder", "x", 5, 1),
        ("North", 2, "Birch", "x", 3, 2),
        ("North", 3, "Cedar", "x", 2, 3),
        ("North", 4, "Dune", "x", 2, 3),
        ("South", 6, "Fjord", "x", 2, 1),
        ("South", 7, "Fjord", "x", 2, 1),
    ],
    "raw_matched": [
        ("East", "Isle", 2, 1),
        ("North", "Alder", 6, 1),
        *NORTH_RUNNERS_UP,
        *SOUTH_RANKINGS,
    ],
}


@pytest.fixture
def root(tmp_path) -> Path:
    rows = [
        make_trip(*values) for *values, row_count in TRIPS for _ in range(row_count)
    ]
    write_month(tmp_path, "2021-01", rows[::2])
    write_month(tmp_path, "2021-02", rows[1::2])
    (tmp_path / "taxi_zone_lookup.csv").write_text(LOOKUP_CSV)
    return tmp_path


@pytest.mark.parametrize("name", rules.PRESETS)
def test_each_preset_writes_expected_rows_in_order(spark, root, name):
    preset = rules.PRESETS[name]
    layout = Layout.under(root.as_uri())
    result = run_report(spark, layout, preset)

    paths = report_paths(str(root / "processed"), preset)
    for path, expected in zip(
        paths, (EXPECTED_SUMMARIES[name], EXPECTED_RANKINGS[name]), strict=True
    ):
        files = sorted(get_data_file_mtimes(path))
        assert [
            row for file in files for row in collect_rows(pq.read_table(file))
        ] == expected
        assert len(files) == 1 or not preset.single_file
    assert_rows_equal(
        read_report(spark, layout.output, preset).stacked(),
        collect_rows(result.stacked()),
    )


def test_borough_summary_and_top_zones_return_sorted_rows(spark, root):
    data = DataFolder(spark, str(root))
    trips = data.trips().repartition(5)
    zones = data.zones().repartition(3)
    assert (
        collect_rows(report.borough_summary(trips, zones))
        == EXPECTED_SUMMARIES["default"]
    )
    assert collect_rows(report.top_zones(trips, zones)) == EXPECTED_RANKINGS["default"]
    top_ranked_rows = [row for row in EXPECTED_RANKINGS["default"] if row[-1] == 1]
    assert collect_rows(report.top_zones(trips, zones, k=1)) == top_ranked_rows


def test_rerun_overwrites_only_its_own_tables(spark, root):
    layout = Layout.under(str(root))
    run_report(spark, layout)
    run_report(spark, layout, rules.RAW_MATCHED)
    write_month(root, "2021-03", [make_trip(2, 1, 5.0)])

    rerun_report = run_report(
        spark, Layout.under(str(root), pattern="*2021-03.parquet")
    )

    assert collect_rows(rerun_report.summary) == [("North", 1, 5.0)]
    assert collect_rows(rerun_report.top_zones) == [("North", "Birch", 1, 1)]
    raw_matched_report = read_report(spark, layout.output, rules.RAW_MATCHED)
    assert_rows_equal(raw_matched_report.summary, EXPECTED_SUMMARIES["raw_matched"])
    assert {path.name for path in (root / "processed").iterdir()} >= {
        "agg_per_borough.parquet",
        "ranked_zones.parquet",
    }


def test_corrupt_file_fails_run_and_preserves_previous_report(spark, root):
    layout = Layout.under(str(root))
    run_report(spark, layout)
    original_mtimes = get_data_file_mtimes(root / "processed")
    truncated_file = write_month(root, "2021-03", [make_trip()])
    truncated_file.write_bytes(truncated_file.read_bytes()[:100])

    with pytest.raises(Exception, match="2021-03"):
        run_report(spark, layout)

    assert get_data_file_mtimes(root / "processed") == original_mtimes


def test_missing_inputs_raise_descriptive_errors(spark, root):
    with pytest.raises(NoTripFilesError, match="No trip files match ferry_"):
        run_report(spark, Layout.under(str(root), pattern="ferry_*"))
    with pytest.raises(FileNotFoundError, match="No zone lookup"):
        run_report(spark, Layout.under(str(root), lookup=str(root / "absent.csv")))
    assert not (root / "processed").exists()


def test_layout_paths_can_be_overridden():
    assert Layout.under("s3a://lake/trips/") == Layout(
        "s3a://lake/trips/",
        "s3a://lake/trips/taxi_zone_lookup.csv",
        "s3a://lake/trips/processed",
    )
    overridden = Layout.under("/a", trips="/b", lookup="/c.csv", output="/d")
    assert overridden == Layout("/b", "/c.csv", "/d")
