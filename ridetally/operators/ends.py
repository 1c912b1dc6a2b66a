"""Explode trips into pickup and dropoff events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from ridetally.schemas import DROPOFF_ID, DROPOFF_TIME, PICKUP_ID, PICKUP_TIME


def explode_trip_ends(trips: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return two rows per trip in one scan, with ``keep_cols``, ``locationid`` and ``time``.

    ``pickups`` and ``dropoffs`` are 0/1 indicators that can be summed. Id or time columns that are
    unused downstream are pruned from the scan.
    """
    is_pickup = col("is_pickup")

    def select_by_event_type(pickup_col: str, dropoff_col: str) -> Column:
        return when(is_pickup, col(pickup_col)).otherwise(col(dropoff_col))

    return trips.withColumn("is_pickup", explode(lit([True, False]))).select(
        *keep_cols,
        select_by_event_type(PICKUP_ID, DROPOFF_ID).alias("locationid"),
        select_by_event_type(PICKUP_TIME, DROPOFF_TIME).alias("time"),
        is_pickup.cast("int").alias("pickups"),
        (~is_pickup).cast("int").alias("dropoffs"),
    )
