"""Registry of named queries, with reference SQL for those that return exact results.

A named query is a public function in a package's ``queries`` module. It takes a SparkSession and a
data directory and returns a DataFrame.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "maintenance",
    "analytics",
    "streaming",
    "approximate",
    "graphs",
    "models",
)

# Streaming queries whose output matches a batch query exactly once all files are processed.
_BATCH_EQUIVALENTS = {
    "stream_trip_report": "trip_report",
    "stream_enrich_trips": "enrich_trips",
}


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    modules = [import_module(f"ridetally.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_definition(name: str) -> str | None:
    """Return a named query's reference DuckDB SQL over the input tables, or None if it has none.

    The SQL favours obvious correctness over performance. Tests validate the jobs against it.
    """
    file_name = f"{_BATCH_EQUIVALENTS.get(name, name)}.sql"
    for package in PACKAGES:
        file = resources.files("ridetally").joinpath(package, "sql", file_name)
        if file.is_file():
            return with_common_ctes(file.read_text(encoding="utf-8"))
    return None


def with_common_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``valid`` and ``labelled``, to ``statement``."""
    common_ctes = (
        resources.files("ridetally")
        .joinpath("sql", "common.sql")
        .read_text(encoding="utf-8")
    )
    return f"{common_ctes}SELECT * FROM (\n{statement})"
