"""Checkpoints and staging tables on shared storage, where they survive executor loss."""

import atexit
import logging
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from ridetally.sources import filesystem

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_writes: Counter[SparkSession] = Counter()
_writes_lock = threading.Lock()
_intermediate_paths: ContextVar[list[str]] = ContextVar("staged_on_the_way")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where no folder is named, a session on a single machine gets a temporary one that lasts until
    the process ends. A cluster has no such fallback, since its executors share no local disk.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="ridetally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if given; otherwise log a warning and return a new scratch path."""
    if output_dir:
        return output_dir
    scratch_dir = new_scratch_path(spark, prefix)
    logger.warning(
        "No output was named, so results go to the scratch folder %s", scratch_dir
    )
    return scratch_dir


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` and truncate its lineage, so reusing it does not rescan the source."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return frame.checkpoint()


def stage(frame: DataFrame, dictionaries: bool = True) -> DataFrame:
    """Materialize ``frame`` like :func:`checkpoint`, but as a Parquet staging table.

    A checkpoint inherits the planner's size estimate, whereas a written table reports its actual
    size, so stage any DataFrame that may be broadcast later. Pass ``dictionaries=False`` to disable
    dictionary encoding for high-cardinality values such as hashes.
    """
    options = {} if dictionaries else {"parquet.enable.dictionary": "false"}
    return _write_and_read(
        frame, new_scratch_path(frame.sparkSession, "staged"), **options
    )


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`stage` the result of ``compute``, then delete its intermediate staging tables."""
    staged_paths: list[str] = []
    context = copy_context()
    context.run(_intermediate_paths.set, staged_paths)
    try:
        return stage(context.run(compute))
    finally:
        for path in staged_paths:
            _remove_staged(spark, path)


class StagingTables:
    """Staging tables for an iterative job, retaining only the latest ``keep`` tables.

    The final result is read from the latest tables, so they remain until :meth:`release` is called.
    """

    def __init__(self, spark: SparkSession, keep: int = 1):
        self._spark, self._keep = spark, keep
        self._own_folders: list[str] = []

    def write(self, frame: DataFrame) -> DataFrame:
        self._own_folders.append(new_scratch_path(self._spark, "staged"))
        staged_df = _write_and_read(frame, self._own_folders[-1])
        self.release(but=self._keep)
        return staged_df

    def release(self, but: int = 0) -> None:
        while len(self._own_folders) > but:
            _remove_staged(self._spark, self._own_folders.pop(0))


@contextmanager
def temporary_stage(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the staging table when the ``with`` block exits."""
    staging_tables = StagingTables(frame.sparkSession)
    try:
        yield staging_tables.write(frame)
    finally:
        staging_tables.release()


def _remove_staged(spark: SparkSession, staged_path: str) -> None:
    fs, hadoop_path = filesystem.get_fs_and_path(spark, staged_path)
    fs.delete(hadoop_path, True)


def _write_and_read(frame: DataFrame, path: str, **options: str) -> DataFrame:
    _intermediate_paths.get([]).append(path)
    with _enable_shuffle_cleanup(frame.sparkSession):
        frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup, since a written table no longer needs its shuffle files.

    Threads share the session config, so the last one to exit reverts the override.
    """
    with _writes_lock:
        enabled_by_user = (
            not _active_writes[spark]
            and spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
        )
        if not enabled_by_user:
            _active_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _writes_lock:
            if _active_writes[spark] > 1:
                _active_writes[spark] -= 1
            elif _active_writes.pop(spark, 0):
                spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
