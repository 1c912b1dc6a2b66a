"""Competition ranks: ties share a rank and leave a gap (1, 2, 2, 4)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, rank


def _rank(keys: Sequence[str], order_col: str) -> Column:
    return rank().over(Window.partitionBy(*keys).orderBy(desc(order_col)))


def rank_within(
    df: DataFrame, keys: Sequence[str], order_col: str = "trip_count"
) -> DataFrame:
    """Add each row's ``rank`` within its group, ordered by ``order_col`` descending."""
    return df.withColumn("rank", _rank(keys, order_col).cast("long"))


def top_with_ties(
    df: DataFrame, keys: Sequence[str], k: int, order_col: str = "trip_count"
) -> DataFrame:
    """Return each group's rows with rank at most ``k``, which may be more or fewer than ``k`` rows.

    The filter is applied directly to the rank, before the cast, so that Spark can discard rows
    outside the top ``k`` in each task before the shuffle.
    """
    ranked = df.withColumn("rank", _rank(keys, order_col)).filter(col("rank") <= k)
    return ranked.withColumn("rank", col("rank").cast("long"))
