"""Monthly trends for the borough summary and top zones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ridetally.functions.times import month_number
from ridetally.operators.lookup import PICKUP
from ridetally.operators.ranking import rank_within
from ridetally.operators.totals import totals_by_label, with_mean_fare
from ridetally.plans.report import TOP_ZONES
from ridetally.schemas import MONTH


def borough_trend(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each borough's monthly trips and mean fare, with MoM and YoY trip count ratios."""
    keys = [PICKUP.borough]
    trip_count = col("trip_count")
    return with_mean_fare(totals_by_label(trips, zones, [MONTH, *keys])).withColumns(
        {
            "month_ratio": trip_count / _lag_calendar_months(trip_count, keys, 1),
            "year_ratio": trip_count / _lag_calendar_months(trip_count, keys, 12),
            "running_count": F.sum(trip_count).over(_monthly_window(keys)),
        }
    )


def monthly_top_zones(
    trips: DataFrame, zones: DataFrame, k: int = TOP_ZONES
) -> DataFrame:
    """Return each borough's top ``k`` zones per month, with their previous month's rank."""
    counts = totals_by_label(trips, zones, [MONTH, *PICKUP.labels]).drop("fare_sum")
    return (
        rank_within(counts, [MONTH, PICKUP.borough])
        .withColumn(
            "previous_rank", _lag_calendar_months(col("rank"), PICKUP.labels, 1)
        )
        .filter(col("rank") <= k)
    )


def _monthly_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(month_number(MONTH))


def _lag_calendar_months(value: Column, keys: Sequence[str], months: int) -> Column:
    """Return ``value`` from exactly ``months`` calendar months earlier, or null if there is none.

    Uses a range frame because the row-based ``lag`` would skip over missing months.
    """
    return F.max(value).over(_monthly_window(keys).rangeBetween(-months, -months))
