"""Date and time helpers for wall-clock timestamps.

``date_trunc``, ``timestamp_diff`` and ``unix_micros`` interpret timestamps in the session time
zone, which shifts any that fall in a daylight-saving gap. These helpers are time zone independent.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    hour,
    lit,
    lpad,
    make_dt_interval,
    substring,
    to_date,
)

from ridetally.functions.numbers import int_div

MONTH_PATTERN = "[0-9]{4}-(?:0[1-9]|1[0-2])"


def month_number(month: Column | str) -> Column:
    """Convert ``YYYY-MM`` to a month index in which consecutive months differ by one."""
    return (
        substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast("int") - 1
    )


def timestamp_to_month_number(timestamp: Column | str) -> Column:
    """Return the :func:`month_number` of the month containing ``timestamp``."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def format_month_number(month_index: Column) -> Column:
    """Format a month index as ``YYYY-MM``. This is the inverse of :func:`month_number`."""
    year = lpad(int_div(month_index, 12).cast("string"), 4, "0")
    return concat(year, lit("-"), lpad((month_index % 12 + 1).cast("string"), 2, "0"))


def timestamp_to_month(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ``YYYY-MM``."""
    return format_month_number(timestamp_to_month_number(timestamp))


def hour_start(timestamp: Column | str) -> Column:
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed seconds between two timestamp columns, including fractional seconds."""
    return (col(end_col) - col(start_col)).cast("decimal(19,6)").cast("double")


def time_slot(time_col: str, duration: timedelta) -> Column:
    """Return the index of the slot (tumbling window of ``duration``) containing each timestamp."""
    elapsed = col(time_col) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return int_div(elapsed.cast("long"), int(duration.total_seconds()))
