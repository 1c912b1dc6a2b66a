"""Running totals over groups that are too large for one task.

A window partitioned by a group sorts the whole group in one task. Here each group is
range-partitioned into bands, such as one-minute intervals or narrow fare ranges. Rows are summed
within their band, and only one total per band enters the group-level window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, zeroifnull

from ridetally.functions.times import time_slot

BAND = "band"


def log_band(value: Column | str, bands_per_doubling: int) -> Column:
    """Bucket finite, non-negative values into ordered log-scale bands without scanning the data.

    Zero maps to the null band, which sorts first.
    """
    return floor(log2(value) * bands_per_doubling)


def minute_band(time_col: str) -> Column:
    """Bucket timestamps by minute, which caps each band at 60 million distinct timestamps."""
    return time_slot(time_col, timedelta(minutes=1))


@dataclass(frozen=True)
class Bands:
    """Window expressions for rows that are grouped by ``keys`` and have an ordered ``band`` column."""

    keys: Sequence[str]

    @property
    def columns(self) -> list[str]:
        """The band's key columns. Spark sorts fastest with the highest-cardinality column first."""
        return [BAND, *self.keys]

    def running_sum(self, amount: Column | str, order_col: str) -> Column:
        """Return the cumulative sum within the band, including the current row."""
        band_window = Window.partitionBy(*self.columns).orderBy(order_col)
        return F.sum(amount).over(
            band_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def sum_before(self, amount: str, order_col: str) -> Column:
        """Return the cumulative sum within the band, excluding the current row."""
        return self.running_sum(amount, order_col) - col(amount)

    def carried_in(self, total: Column | str) -> Column:
        """Sum ``total`` over the group's preceding bands. Expects one row per band."""
        group_window = Window.partitionBy(*self.keys).orderBy(BAND)
        return zeroifnull(
            F.sum(total).over(group_window.rowsBetween(Window.unboundedPreceding, -1))
        )
