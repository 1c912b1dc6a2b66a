"""Exact quantiles per group, without loading a whole group into one task.

Spark's exact ``percentile`` buffers all of a group's values in one task's memory. Here trips are
counted per distinct value, the counts are summed per band of values, and only the few bands that
contain a target position are sorted.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ridetally.operators.bands import BAND, Bands, log_band
from ridetally.operators.joins import join_null_safe

# Bands per doubling of the value: fine for fractional values, coarse for low-cardinality integers.
FINE_BANDS = 128
COARSE_BANDS = 4


def nearest_rank(percent: int) -> str:
    """Return SQL for the first position with at least ``percent`` of the group at or below it."""
    return f"(group_size * {percent} + 99) div 100"


def neighbouring_ranks(percent: int) -> tuple[str, str]:
    """Return SQL for the lower and upper positions used to interpolate the given percentile."""
    scaled_offset = f"(group_size - 1) * {percent}"
    return f"{scaled_offset} div 100 + 1", f"({scaled_offset} + 99) div 100 + 1"


def order_statistics(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, str],
    totals: Mapping[str, Column] | None = None,
    bands_per_doubling: int = FINE_BANDS,
) -> DataFrame:
    """Return one row per group with its ``trip_count``, ``totals`` and value at each position.

    ``histogram`` holds the ``trip_count`` per group and distinct ``value_col``, which must be finite
    and non-negative. Each position is a SQL expression over ``group_size`` that gives a 1-based
    ascending rank. Each of ``totals`` is summed over the group's histogram rows.
    """
    bands = Bands(keys)
    histogram = histogram.withColumn(BAND, log_band(value_col, bands_per_doubling))
    measures = {"group_size": col("trip_count"), **(totals or {})}
    target_bands = _find_bands_at_positions(
        histogram, bands, positions.values(), measures
    )
    quantile_exprs = [
        expr(f"min(IF(reached >= {position}, {value_col}, NULL)) AS {name}")
        for name, position in positions.items()
    ]
    return (
        join_null_safe(histogram, target_bands, bands.columns)
        .withColumn(
            "reached", col("before") + bands.running_sum("trip_count", value_col)
        )
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in measures), *quantile_exprs)
        .withColumnRenamed("group_size", "trip_count")
    )


def _find_bands_at_positions(
    histogram: DataFrame,
    bands: Bands,
    positions: Iterable[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return the bands that contain a target position, along with their group's totals.

    ``before`` is the number of trips in the group's preceding bands.
    """
    group_window = Window.partitionBy(*bands.keys)
    band_totals = histogram.groupBy(*bands.columns).agg(
        F.sum("trip_count").alias("band_size"),
        *(F.sum(measure).alias(name) for name, measure in measures.items()),
    )
    band_offsets = band_totals.select(
        *bands.columns,
        "band_size",
        bands.carried_in("band_size").alias("before"),
        *(F.sum(name).over(group_window).alias(name) for name in measures),
    )
    conditions = (
        f"({position}) - before BETWEEN 1 AND band_size" for position in positions
    )
    return band_offsets.filter(" OR ".join(conditions))
