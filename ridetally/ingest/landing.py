"""Landing job in which executors download missing files directly to shared storage.

The job is safe to interrupt and rerun. A file is renamed to its final path only once complete. A
rerun skips complete files, replaces truncated ones and downloads the rest.
"""

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ridetally.ingest.manifest import (
    FIRST_MONTH,
    LAST_MONTH,
    Publisher,
    expected_files,
    expected_lookup,
    list_trip_files,
    plan_fetches,
)
from ridetally.ingest.tasks import MAX_CONNECTIONS, flat_map_files
from ridetally.ingest.transfer import (
    TRANSFER_ERRORS,
    CorruptFileError,
    download,
    get_file_stats,
    probe,
)
from ridetally.plans.job import Layout, Report, run_report
from ridetally.plans.rules import DEFAULT, ReportRules
from ridetally.schemas import LONG, STRING, schema_of
from ridetally.sources import filesystem
from ridetally.sources.frames import folder_listing
from ridetally.sources.trips import TRIP_FILE_PATTERN
from ridetally.workspace import checkpoint

logger = logging.getLogger(__name__)

_SOURCE_LISTING_SCHEMA = schema_of(file_name=STRING, size_bytes=LONG)
LANDING_LOG_SCHEMA = schema_of(
    file_name=STRING,
    source_month=STRING,
    status=STRING,
    row_count=LONG,
    size_bytes=LONG,
    error=STRING,
)


class Landing(NamedTuple):
    """Result of a run: the status of each expected file and all trip files now in the folder."""

    log: DataFrame
    trip_files: DataFrame


class LandingError(RuntimeError):
    """Raised when downloads fail. All other files have landed; ``log`` has each file's status."""

    def __init__(self, message: str, log: DataFrame):
        super().__init__(message)
        self.log = log


def land_months(
    spark: SparkSession,
    publisher: Publisher,
    folder: str,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    max_connections: int = MAX_CONNECTIONS,
) -> Landing:
    """Ensure ``folder`` contains the lookup and the trip file for every month in the range."""
    manifest = expected_files(spark, publisher, first_month, last_month)
    log = land_files(manifest, folder, max_connections)
    listing = folder_listing(spark, folder, TRIP_FILE_PATTERN)
    logger.info("%d trip files in %s", listing.count(), folder)
    return Landing(log, list_trip_files(listing).orderBy("position"))


def ensure_lookup(spark: SparkSession, url: str, path: str) -> None:
    """Download the lookup to ``path`` if it is missing or truncated. Error pages are never saved.

    An existing lookup is kept if the source is unavailable or does not report a size.
    """
    folder, file_name = filesystem.split(path)
    land_files(expected_lookup(spark, url, file_name), folder, max_connections=1)


def land_and_report(
    spark: SparkSession,
    publisher: Publisher,
    root: str,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
    rules: ReportRules = DEFAULT,
) -> Report:
    """Download the publisher's files and build both report tables under ``root``."""
    land_files(expected_files(spark, publisher, first_month, last_month), root)
    return run_report(spark, Layout.under(root), rules)


def plan_landing(
    manifest: DataFrame, folder: str, max_connections: int = MAX_CONNECTIONS
) -> DataFrame:
    """Build a download plan by comparing file sizes at the source with those in ``folder``."""
    source_listing = flat_map_files(
        manifest, _probe_source_file, _SOURCE_LISTING_SCHEMA, max_connections
    )
    return plan_fetches(
        manifest, source_listing, folder_listing(manifest.sparkSession, folder)
    )


def land_files(
    manifest: DataFrame, folder: str, max_connections: int = MAX_CONNECTIONS
) -> DataFrame:
    """Land the files in ``manifest`` and log each as ``skipped``, ``fetched`` or ``failed``.

    If any download fails, :class:`LandingError` is raised after all files have been attempted.
    """
    spark = manifest.sparkSession
    filesystem.make_folder(spark, folder)
    land_file = partial(_land_file, filesystem.qualify_path(spark, folder))
    plan = plan_landing(manifest, folder, max_connections)
    # Checkpoint the log so that later actions on it do not repeat the downloads.
    log = checkpoint(
        flat_map_files(plan, land_file, LANDING_LOG_SCHEMA, max_connections)
    )

    status_counts = dict(log.groupBy("status").count().collect())
    logger.info("Landing in %s: %s", folder, status_counts)
    if "failed" in status_counts:
        failure = log.filter("status = 'failed'").orderBy("file_name").first()
        message = f"{status_counts['failed']} file(s) failed, the first {failure.file_name}: {failure.error}"
        raise LandingError(message, log)
    return log


def _probe_source_file(file: dict) -> Iterator[dict]:
    is_available, size_bytes = probe(file["url"])
    if is_available:
        yield {"file_name": file["file_name"], "size_bytes": size_bytes}


def _land_file(folder: str, file: dict) -> Iterator[dict]:
    try:
        status, (row_count, size_bytes) = _fetch_if_needed(
            file, f"{folder}/{file['file_name']}"
        )
    except TRANSFER_ERRORS as error:
        yield {**file, "status": "failed", "error": f"{type(error).__name__}: {error}"}
    else:
        yield {
            **file,
            "status": status,
            "row_count": row_count,
            "size_bytes": size_bytes,
        }


def _fetch_if_needed(file: dict, target: str) -> tuple[str, tuple[int, int]]:
    if file["state"] == "unpublished":
        raise FileNotFoundError(f"{file['url']} is not on offer")
    try:
        if file["state"] == "landed":
            return "skipped", get_file_stats(target)
    except CorruptFileError:
        logger.warning("%s has a plausible size but is damaged", target)
    return "fetched", download(file["url"], target)
