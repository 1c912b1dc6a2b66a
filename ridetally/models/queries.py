"""Queries that fit and apply the models on a data folder.

A predictor saves its model at ``output``, which must not exist yet.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridetally.models import demand_clusters, forecast, rate_cards, unusual_trips
from ridetally.models.predictors import (
    FIRST_SCORED_MONTH,
    DurationPredictor,
    FarePredictor,
    TipPredictor,
)
from ridetally.schemas import FARE, MONTH, PICKUP_TIME, ROUTE, CORE_TRIP_COLUMNS
from ridetally.sources.folder import DataFolder
from ridetally.workspace import resolve_output_dir


def fit_fare_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed, per-mile and per-minute fare components for each operator and year."""
    return rate_cards.fit_rate_cards(DataFolder(spark, data_dir).trips())


def estimate_fares(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = FIRST_SCORED_MONTH,
) -> DataFrame:
    """Train on files before ``since`` and estimate fares for the rest, including missing fares."""
    trips = DataFolder(spark, data_dir).trips()
    model_path = resolve_output_dir(spark, output, "fare-model")
    scored = FarePredictor().train_and_score(trips, model_path, since)
    return scored.select(PICKUP_TIME, *ROUTE, "trip_miles", FARE, "estimated_fare")


def predict_trip_duration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = FIRST_SCORED_MONTH,
) -> DataFrame:
    """Train on files before ``since`` and predict trip durations for the rest."""
    trips = DataFolder(spark, data_dir).trips()
    model_path = resolve_output_dir(spark, output, "time-model")
    scored = DurationPredictor().train_and_score(trips, model_path, since)
    return scored.select(
        PICKUP_TIME, *ROUTE, "trip_miles", "trip_time", "predicted_seconds"
    )


def predict_tipping(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: str = FIRST_SCORED_MONTH,
) -> DataFrame:
    """Train on files before ``since`` and predict tip probabilities for the rest."""
    trips = DataFolder(spark, data_dir).trips()
    model_path = resolve_output_dir(spark, output, "tip-model")
    scored = TipPredictor().train_and_score(trips, model_path, since)
    return scored.select(*CORE_TRIP_COLUMNS, "tipped", "tip_probability")


def cluster_location_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into four clusters by their time-of-day demand profile."""
    return demand_clusters.cluster_locations(DataFolder(spark, data_dir).trips())


def forecast_borough_demand(
    spark: SparkSession, data_dir: str, cutoff: str = forecast.CUTOFF.isoformat()
) -> DataFrame:
    """Return forecast and actual pickups per borough for the four weeks from the cutoff date."""
    folder = DataFolder(spark, data_dir)
    return forecast.forecast_demand(
        folder.trips(), folder.zones(), date.fromisoformat(cutoff)
    )


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with its anomaly score and the measure that contributes most to it."""
    trips = DataFolder(spark, data_dir).trips()
    trip_measures = trips.select(
        MONTH, PICKUP_TIME, *ROUTE, *unusual_trips.MEASURES.values()
    )
    return unusual_trips.score_trips(
        trip_measures, unusual_trips.fit_trip_baseline(trips)
    )
