"""Entry points for running graph queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ridetally.graphs import communities, pagerank, paths, tours
from ridetally.sources.folder import DataFolder


def location_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each location in the trip graph."""
    return pagerank.location_pagerank(DataFolder(spark, data_dir).trips())


def quickest_location_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path travel time for every reachable pair of locations."""
    return paths.shortest_paths(paths.direct_legs(DataFolder(spark, data_dir).trips()))


def travel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into communities based on the trips between them."""
    data = DataFolder(spark, data_dir)
    return communities.travel_communities(data.trips(), data.zones())


def minimum_vehicle_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of continuous vehicle tours needed per operator and day."""
    return tours.minimum_tours(DataFolder(spark, data_dir).trips())
