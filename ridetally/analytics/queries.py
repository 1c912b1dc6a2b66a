"""Entry points that run the analytics queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ridetally.analytics import (
    companies,
    demand,
    fares,
    places,
    pooling,
    service,
    trends,
)
from ridetally.sources.folder import DataFolder


def location_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, rank and share of borough trips for each pickup location."""
    data = DataFolder(spark, data_dir)
    return places.location_totals(data.trips(), data.zones())


def top_dropoff_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's top three dropoff zones by trip count."""
    data = DataFolder(spark, data_dir)
    return places.top_dropoff_zones(data.trips(), data.zones())


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common destinations from each pickup zone."""
    data = DataFolder(spark, data_dir)
    return places.top_destinations(data.trips(), data.zones())


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count and mean fare per origin-destination borough pair."""
    data = DataFolder(spark, data_dir)
    return places.borough_flows(data.trips(), data.zones())


def location_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dropoffs minus pickups per location and hour of day."""
    return places.net_flow(DataFolder(spark, data_dir).trips())


def monthly_borough_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly borough summary with month-over-month and year-over-year ratios."""
    data = DataFolder(spark, data_dir)
    return trends.borough_trend(data.trips(), data.zones())


def monthly_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each borough's top three zones per month, with their previous month's rank."""
    data = DataFolder(spark, data_dir)
    return trends.monthly_top_zones(data.trips(), data.zones())


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's pickup count and mean fare by weekday and hour."""
    data = DataFolder(spark, data_dir)
    return demand.weekly_rhythm(data.trips(), data.zones())


def daily_location_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily pickups per location, with trailing 7-day averages."""
    return demand.daily_demand(DataFolder(spark, data_dir).trips())


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peak number of concurrent trips per pickup borough and day."""
    data = DataFolder(spark, data_dir)
    return demand.peak_concurrency(data.trips(), data.zones())


def fare_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips and fares by zone, borough and city in one table."""
    data = DataFolder(spark, data_dir)
    return fares.totals_by_level(data.trips(), data.zones())


def fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fare percentiles per pickup borough."""
    data = DataFolder(spark, data_dir)
    return fares.fare_percentiles(data.trips(), data.zones())


def fares_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics by pickup borough and distance band."""
    data = DataFolder(spark, data_dir)
    return fares.fares_by_distance(data.trips(), data.zones())


def route_fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly price index that controls for changes in route mix."""
    return fares.route_fare_index(DataFolder(spark, data_dir).trips())


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median duration, p90 duration and mean speed per route and day part."""
    return service.route_travel_times(DataFolder(spark, data_dir).trips())


def pickup_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wait times for trips with and without a wheelchair-accessible vehicle request."""
    data = DataFolder(spark, data_dir)
    return service.wait_times(data.trips(), data.zones())


def operator_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each operator's market share by month and borough."""
    data = DataFolder(spark, data_dir)
    return companies.market_share(data.trips(), data.zones())


def revenue_and_driver_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum fares, tips, extra charges and driver pay per operator and month."""
    return companies.revenue_and_pay(DataFolder(spark, data_dir).trips())


def shared_ride_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-ride requests and matches per operator and month."""
    return companies.shared_ride_rates(DataFolder(spark, data_dir).trips())


def ride_pooling_potential(
    spark: SparkSession, data_dir: str, gap_minutes: int = pooling.GAP_MINUTES
) -> DataFrame:
    """Count the trips that could be saved by pairing same-route rides with similar pickup times."""
    return pooling.pooling_potential(DataFolder(spark, data_dir).trips(), gap_minutes)
