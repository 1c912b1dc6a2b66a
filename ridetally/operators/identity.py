"""Row hashing to identify duplicate trips, which have no primary key.

Two rows are duplicates if they match in every column of the monthly files. Null equals null and
NaN equals NaN, consistent with Spark's grouping semantics.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ridetally.schemas import TRIP_COLUMNS

TRIP_HASH = "trip_hash"


def with_trip_hash(trips: DataFrame) -> DataFrame:
    """Add a 64-bit hash that is identical for all duplicates of a trip.

    Collisions are possible, so the hash only narrows down the rows to compare.
    """
    return trips.withColumn(TRIP_HASH, xxhash64(*TRIP_COLUMNS))
