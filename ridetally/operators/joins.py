"""Size-checked broadcasts and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ridetally.workspace import stage

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the smaller side of a join if it is within the size limit.

    The planner's initial estimate is based on file sizes and assumes that filters and aggregates
    remove no rows. If it exceeds the limit, the DataFrame is written out and its size checked again.
    If it is still too large, the join shuffles and adaptive query execution splits skewed
    partitions. That works only for a plain table scan like this, not a plan ending in an aggregate.
    """
    if not is_small(df):
        df = stage(df)
    return broadcast(df) if is_small(df) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join. Each join key appears once in the output."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``df`` is within the broadcast limit."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= BROADCAST_LIMIT_BYTES
