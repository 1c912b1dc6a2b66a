"""Partition size limits for tasks that buffer all their input, such as sorts and hash aggregations.

Spark sizes partitions by compressed bytes, and trip data is about ten times larger in memory. These
sizes are only configurable per session, so context managers override them temporarily. The Spark
action must run inside the ``with`` block.
"""

import re
import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SCAN_BYTES = 32 * 1024 * 1024
GROUPING_BYTES = 16 * 1024 * 1024

_SCAN_SETTING = "spark.sql.files.maxPartitionBytes"
_SHUFFLE_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SHUFFLE_COUNT_SETTING = "spark.sql.shuffle.partitions"

# Rows compress less well in a shuffle than in Parquet.
_SHUFFLE_TASKS_PER_SCAN_TASK = 2

# Maps (session, config key) to the caller's original value and the currently requested values.
_active_overrides: dict[tuple[SparkSession, str], tuple[str | None, list[int]]] = {}
_overrides_lock = threading.Lock()


def limit_scan_partition_size(
    spark: SparkSession, max_bytes: int = SCAN_BYTES
) -> AbstractContextManager[None]:
    """Limit scan partitions to ``max_bytes``. A row group cannot be split, regardless of its size."""
    return _override_if_stricter(spark, _SCAN_SETTING, max_bytes, min)


@contextmanager
def small_groupings(rows: DataFrame) -> Iterator[None]:
    """Limit scan and shuffle partition sizes when grouping ``rows`` by high-cardinality keys.

    Adaptive query execution coalesces small partitions but does not split large ones for an
    aggregation, so the shuffle partition count must scale with the input.
    """
    spark = rows.sparkSession
    with (
        limit_scan_partition_size(spark, GROUPING_BYTES),
        _override_if_stricter(spark, _SHUFFLE_SIZE_SETTING, GROUPING_BYTES, min),
    ):
        # Use a new DataFrame, since one that is already planned keeps its original partitioning.
        num_partitions = (
            rows.select("*").rdd.getNumPartitions() * _SHUFFLE_TASKS_PER_SCAN_TASK
        )
        with _override_if_stricter(spark, _SHUFFLE_COUNT_SETTING, num_partitions, max):
            yield


@contextmanager
def _override_if_stricter(
    spark: SparkSession, setting: str, value: int, strictest: Callable[[list[int]], int]
) -> Iterator[None]:
    """Override ``setting`` if ``value`` is stricter. The last thread to exit restores the original."""
    with _overrides_lock:
        initial_state = spark.conf.get(setting, None), [
            _parse_size(spark.conf.get(setting))
        ]
        original, values = _active_overrides.setdefault((spark, setting), initial_state)
        spark.conf.set(setting, strictest([*values, value]))
        values.append(value)
    try:
        yield
    finally:
        with _overrides_lock:
            values.remove(value)
            if len(values) > 1:
                spark.conf.set(setting, strictest(values))
            else:
                del _active_overrides[spark, setting]
                if original is None:
                    spark.conf.unset(setting)
                else:
                    spark.conf.set(setting, original)


def _parse_size(text: str) -> int:
    """Parse a plain count, or convert a size string such as ``128m`` to bytes."""
    digits, unit = re.match(r"\s*(\d+)([kmgtp]?)", text.lower()).groups()
    return int(digits) * 1024 ** "bkmgtp".index(unit or "b")
