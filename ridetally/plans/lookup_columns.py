"""Trip summaries grouped by the zone lookup's extra columns, such as service class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode, lit, map_from_arrays

from ridetally.operators.lookup import get_extra_columns
from ridetally.operators.totals import sum_columns, with_mean_fare
from ridetally.plans.job import Layout, write_report
from ridetally.plans.report import label_pickups, pickup_totals
from ridetally.plans.rules import BY_LOCATION
from ridetally.schemas import FARE, ROUTE
from ridetally.sources.trips import read_trips
from ridetally.sources.zones import read_extra_headers, read_zones
from ridetally.workspace import stage


def summarise_lookup_columns(spark: SparkSession, layout: Layout) -> DataFrame:
    """Return location count, trip count and mean fare per value of each extra lookup column.

    Each location uses its first lookup row with no missing values, so every column breaks down the
    same trips. Also writes the by-location report, with all extra columns, from the same scan.
    """
    trips = read_trips(spark, layout.trips, layout.pattern, columns=[*ROUTE, FARE])
    zones = read_zones(spark, layout.lookup, first_is_note=False)
    location_totals = stage(pickup_totals(trips, zones, BY_LOCATION))
    write_report(location_totals, zones, layout.output, BY_LOCATION)
    headers = lit(read_extra_headers(spark, layout.lookup))
    values_by_header = map_from_arrays(headers, array(*get_extra_columns(zones))).cast(
        "map<string, string>"
    )
    totals = (
        label_pickups(location_totals, zones, BY_LOCATION)
        .select(
            explode(values_by_header).alias("column_name", "column_value"),
            "trip_count",
            "fare_sum",
        )
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("location_count"), *sum_columns("trip_count", "fare_sum"))
    )
    return with_mean_fare(totals)
