"""Sketches and aggregates whose size is bounded regardless of trip volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from ridetally.operators.cleaning import (
    is_valid_trip,
    filter_finite_fare_trips,
    valid_trips,
)
from ridetally.operators.lookup import PICKUP, with_pickup_labels
from ridetally.operators.totals import count_trips, sum_columns
from ridetally.schemas import FARE, LONG, MONTH, ROUTE, STRING, schema_of
from ridetally.sources import filesystem
from ridetally.sources.sinks import PartitionedTable
from ridetally.workspace import checkpoint

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
RANK_ERROR = 0.001

# 2**14 registers use 16 KiB per monthly sketch and give a standard error of 0.8%.
SKETCH_PRECISION = 14

FREQUENT_ONE_IN = 1000

_ROUTE_SKETCHES = schema_of(source_month=STRING, trip_count=LONG, routes=BinaryType())


def fare_quantiles(
    trips: DataFrame, zones: DataFrame, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Estimate fare quantiles per pickup borough, within a relative rank error ``rank_error``."""
    estimates = percentile_approx(FARE, list(QUANTILES.values()), int(1 / rank_error))
    return (
        with_pickup_labels(filter_finite_fare_trips(trips), zones)
        .groupBy(PICKUP.borough)
        .agg(
            count("*").alias("trip_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def sketch_table(spark: SparkSession, sketch_dir: str) -> PartitionedTable:
    path = filesystem.join(sketch_dir, "route_sketches.parquet")
    return PartitionedTable(spark, path, _ROUTE_SKETCHES, [MONTH])


def store_route_sketches(trips: DataFrame, sketch_dir: str) -> None:
    """Write a HyperLogLog route sketch per month, overwriting only the partitions in ``trips``."""
    is_valid = is_valid_trip()
    sketches = trips.groupBy(MONTH).agg(
        count_if(is_valid).alias("trip_count"),
        hll_sketch_agg(when(is_valid, xxhash64(*ROUTE)), SKETCH_PRECISION).alias(
            "routes"
        ),
    )
    sketch_table(trips.sparkSession, sketch_dir).replace_partitions(sketches)


def distinct_routes(spark: SparkSession, sketch_dir: str) -> DataFrame:
    """Estimate distinct routes per month, per year and overall, using only the stored sketches."""
    periods = array(MONTH, substring(MONTH, 1, 4), lit("all"))
    estimate = hll_sketch_estimate(hll_union_agg("routes"))
    return (
        sketch_table(spark, sketch_dir)
        .read()
        .filter("trip_count > 0")
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(*sum_columns("trip_count"), estimate.alias("route_estimate"))
    )


def frequent_routes(trips: DataFrame, one_in: int = FREQUENT_ONE_IN) -> DataFrame:
    """Return routes that account for at least ``1 / one_in`` of all valid trips.

    Route cardinality is bounded by the number of location pairs, not by trip volume, so counting
    per route is both exact and cheaper than a heavy-hitter sketch in Python.
    """
    route_counts = checkpoint(count_trips(valid_trips(trips), ROUTE))
    return route_counts.select(
        *ROUTE,
        col("trip_count").alias("trip_estimate"),
        route_counts.select(F.sum("trip_count")).scalar().alias("total_trips"),
    ).filter(col("trip_estimate") * one_in >= col("total_trips"))
