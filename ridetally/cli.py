"""CLI with subcommands ``land``, ``report``, ``inspect``, ``score``, and one per named query."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ridetally.catalog import named_queries
from ridetally.ingest import landing, manifest
from ridetally.ingest.inspection import profile_files
from ridetally.models.convergence import NotConvergedError
from ridetally.models.predictors import PREDICTORS
from ridetally.plans.job import Layout, run_report
from ridetally.plans.report import TOP_ZONES
from ridetally.plans.rules import DEFAULT, PRESETS
from ridetally.session import build_session
from ridetally.sources.folder import DataFolder
from ridetally.sources.trips import TRIP_FILE_PATTERN

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_USER_FACING_ERRORS = (
    FileExistsError,
    FileNotFoundError,
    ValueError,
    NotConvergedError,
    landing.LandingError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show or save its result. Returns the process's exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ridetally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"ridetally {args.command}"
    )
    try:
        result = args.run(spark, args)
    except _USER_FACING_ERRORS as error:
        print(f"ridetally: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)
    return 0


def _land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Download the monthly trip files and zone lookup if missing from the data directory."""
    publisher = manifest.Publisher(args.trips_url, args.lookup_url)
    month_range = args.first_month, args.last_month
    if args.dry_run:
        expected = manifest.expected_files(spark, publisher, *month_range)
        return landing.plan_landing(expected, args.root).orderBy("file_name")
    if args.report:
        return landing.land_and_report(
            spark, publisher, args.root, *month_range
        ).stacked()
    return landing.land_months(spark, publisher, args.root, *month_range).trip_files


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the borough summary and the top zones."""
    layout = Layout.under(args.root, args.trips, args.lookup, args.output, args.pattern)
    if args.lookup_url:
        landing.ensure_lookup(spark, args.lookup_url, layout.lookup)
    return run_report(spark, layout, PRESETS[args.rules], args.top).stacked()


def _inspect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile each monthly file's shape and column types, listing schema drift first."""
    profile = profile_files(spark, args.root, args.pattern)
    return profile.orderBy(profile.drifted.desc(), "file_name", "column_name")


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the trips in the data directory with a saved model."""
    trips = DataFolder(spark, args.root).trips()
    return PREDICTORS[args.predict]().score_with_saved(trips, args.model)


def _query(
    query: Callable[..., DataFrame], spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    options = {
        option.name: getattr(args, option.name) for option in _get_query_options(query)
    }
    return query(spark, args.root, **options)


def _get_query_options(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    parameters = inspect.signature(query).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.default is not parameter.empty
    ]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ridetally", description="Trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Command, summary: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "root", help="the data folder, local or in any store Spark can reach"
        )
        command.add_argument(
            "--show", type=int, default=50, metavar="N", help="rows to print"
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result to a new table"
        )
        command.set_defaults(run=handler)
        return command

    land = add_command("land", _land, _land.__doc__)
    land.add_argument(
        "--trips-url", required=True, help="the folder of the monthly files"
    )
    land.add_argument("--lookup-url", required=True, help="the lookup's CSV file")
    land.add_argument("--first-month", default=manifest.FIRST_MONTH, metavar="YYYY-MM")
    land.add_argument("--last-month", default=manifest.LAST_MONTH, metavar="YYYY-MM")
    mode = land.add_mutually_exclusive_group()
    mode.add_argument(
        "--dry-run", action="store_true", help="only show what would be fetched"
    )
    mode.add_argument(
        "--report", action="store_true", help="write the report afterwards"
    )

    report = add_command("report", _report, _report.__doc__)
    report.add_argument("--rules", choices=PRESETS, default=DEFAULT.name)
    report.add_argument(
        "--top", type=int, default=TOP_ZONES, help="the last rank to keep"
    )
    report.add_argument("--trips", help="a folder or table to read instead of the root")
    report.add_argument("--pattern", default=TRIP_FILE_PATTERN)
    report.add_argument("--lookup", help="a lookup to read instead of the root's")
    report.add_argument(
        "--lookup-url", help="where to fetch the lookup if missing or cut off"
    )
    report.add_argument(
        "--output", help="a folder to write to instead of <root>/processed"
    )

    add_command("inspect", _inspect, _inspect.__doc__).add_argument(
        "--pattern", default=TRIP_FILE_PATTERN
    )

    score = add_command("score", _score, _score.__doc__)
    score.add_argument("--predict", choices=PREDICTORS, required=True)
    score.add_argument(
        "--model", required=True, help="the --output of the job that fitted it"
    )

    for name, query in named_queries().items():
        command = add_command(name, partial(_query, query), query.__doc__)
        for option in _get_query_options(query):
            command.add_argument(
                "--" + option.name.replace("_", "-"),
                default=option.default,
                required=option.name == "output",
                type=int if isinstance(option.default, int) else str,
                nargs="+" if isinstance(option.default, tuple) else None,
            )
    return parser
