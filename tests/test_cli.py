"""Test the CLI in-process using the shared test SparkSession."""

import pyarrow.parquet as pq
import pytest

from ridetally.catalog import named_queries
from ridetally.cli import main
from tests.support import collect_rows, make_trip, write_month

pytestmark = pytest.mark.usefixtures("spark")


def test_ingest_report_and_query_end_to_end(tmp_path, capsys):
    source = tmp_path / "source"
    root = str(tmp_path / "root")
    write_month(
        source,
        "2021-01",
        [make_trip(1, tips=1.5), make_trip(1, tips=0.0), make_trip(2, fare=-1.0)],
    )
    (source / "zones.csv").write_text(
        "LocationID,Borough,Zone,zone_note\n1,North,Alder,x\n"
    )
    url_args = [
        "--trips-url",
        source.as_uri(),
        "--lookup-url",
        (source / "zones.csv").as_uri(),
    ]
    month_args = ["--first-month", "2021-01", "--last-month", "2021-01"]

    for command, expected in [
        (["land", root, *url_args, *month_args, "--dry-run"], "missing"),
        (["land", root, *url_args, *month_args], "fhvhv_tripdata_2021-01.parquet"),
        (["inspect", root], "timestamp"),
        (["report", root, "--rules", "by_location"], "Alder"),
        (["top_zones", root, "--k", "1"], "Alder"),
    ]:
        assert main(command) == 0
        assert expected in capsys.readouterr().out

    filter_args = ["--columns", "source_month", "tips", "--condition", "tips > 1"]
    assert (
        main(
            [
                "filter_trips_by_expression",
                root,
                *filter_args,
                "--save",
                f"{root}/extract",
            ]
        )
        == 0
    )
    assert collect_rows(pq.read_table(f"{root}/extract")) == [("2021-01", 1.5)]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["report"], "No zone lookup"),
        (["report", "--pattern", "ferry_*"], "No trip files"),
        (["diff_trip_editions"], "No trip_updates table"),
        (["estimate_fares", "--output", "."], "needs a new path"),
        (
            ["land", "--trips-url", "a", "--lookup-url", "b", "--last-month", "22-5"],
            "YYYY-MM",
        ),
    ],
)
def test_invalid_input_prints_error_and_exits_nonzero(
    tmp_path, capsys, command, message
):
    write_month(tmp_path, "2021-01", [make_trip()])
    assert main([*command, str(tmp_path)]) == 1
    assert message in capsys.readouterr().err


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in named_queries())


def test_training_requires_output_path_and_scoring_loads_saved_model(tmp_path, capsys):
    write_month(tmp_path, "2021-01", [make_trip(tips=1.0), make_trip(tips=0.0)])
    root = str(tmp_path)
    model_path = str(tmp_path / "model")
    with pytest.raises(SystemExit):
        main(["predict_tipping", root])
    assert "required: --output" in capsys.readouterr().err
    score_args = [
        "score",
        root,
        "--predict",
        "tipping",
        "--model",
        model_path,
        "--save",
        f"{root}/scored",
    ]
    assert main(score_args) == 1
    assert (
        main(["predict_tipping", root, "--output", model_path]) == main(score_args) == 0
    )
    probabilities = pq.read_table(f"{root}/scored")["tip_probability"].to_pylist()
    assert probabilities == pytest.approx([0.5, 0.5], abs=0.01)
