"""Entry points that run the approximate and sampling queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ridetally.approximate import sampling, sketches
from ridetally.schemas import MONTH, CORE_TRIP_COLUMNS
from ridetally.sources.folder import DataFolder
from ridetally.workspace import resolve_output_dir


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 fares per pickup borough in a single pass."""
    data = DataFolder(spark, data_dir)
    return sketches.fare_quantiles(data.trips(), data.zones())


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly route sketches and estimate distinct routes per month, per year and overall."""
    output_dir = resolve_output_dir(spark, output, "route-sketches")
    sketches.store_route_sketches(DataFolder(spark, data_dir).trips(), output_dir)
    return sketches.distinct_routes(spark, output_dir)


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 1 in 1,000 trips."""
    return sketches.frequent_routes(DataFolder(spark, data_dir).trips())


def sampled_borough_summary(
    spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Estimate the borough summary from a 1-in-10 random sample of trips."""
    data = DataFolder(spark, data_dir)
    return sampling.estimate_borough_summary(data.trips(), data.zones(), seed=seed)


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Return a weighted 1-in-100 trip sample, stratified to cover every month and borough."""
    data = DataFolder(spark, data_dir)
    trips = data.trips().select(MONTH, *CORE_TRIP_COLUMNS)
    return sampling.stratified_sample(trips, data.zones(), seed=seed)
