"""Predictors for trip fare, duration and tip probability."""

import logging
from abc import ABC, abstractmethod

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, log, weekday, when, year

from ridetally.functions.numbers import clamp, is_finite, is_positive_finite
from ridetally.functions.text import flag_is_set
from ridetally.functions.times import seconds_between
from ridetally.models.linear import (
    Features,
    fit_log_linear,
    fit_logistic,
    predict_amount,
    predict_probability,
)
from ridetally.models.plausibility import has_plausible_miles, has_plausible_time
from ridetally.operators.bands import log_band
from ridetally.operators.cleaning import (
    drop_incomplete_rows,
    filter_finite_fare_trips,
    valid_trips,
)
from ridetally.schemas import (
    DROPOFF_ID,
    FARE,
    MONTH,
    OPERATOR,
    PICKUP_ID,
    PICKUP_TIME,
    ROUTE,
)
from ridetally.sources import filesystem

logger = logging.getLogger(__name__)

FIRST_SCORED_MONTH = "2022-07"

_SATURDAY = 5


class Predictor(ABC):
    """Base class for per-trip models. Subclasses define eligibility, training and scoring."""

    @abstractmethod
    def eligible(self, trips: DataFrame) -> DataFrame: ...

    @abstractmethod
    def fit(self, eligible_trips: DataFrame) -> PipelineModel: ...

    @abstractmethod
    def score(self, eligible_trips: DataFrame, model: PipelineModel) -> DataFrame: ...

    def train_and_score(
        self,
        trips: DataFrame,
        model_path: str,
        first_scored_month: str = FIRST_SCORED_MONTH,
    ) -> DataFrame:
        """Train on the files before ``first_scored_month``, save the model, and score the rest."""
        if filesystem.exists(trips.sparkSession, model_path):
            raise FileExistsError(f"{model_path} exists; a new model needs a new path")
        in_scoring_period = col(MONTH) >= first_scored_month
        self.fit(self.eligible(trips.filter(~in_scoring_period))).save(model_path)
        logger.info("Saved the model at %s", model_path)
        # Reload the model: the fitted one references its session, which can break task serialisation.
        return self.score_with_saved(trips.filter(in_scoring_period), model_path)

    def score_with_saved(self, trips: DataFrame, model_path: str) -> DataFrame:
        if not filesystem.exists(trips.sparkSession, model_path):
            raise FileNotFoundError(f"No saved model at {model_path}")
        return self.score(self.eligible(trips), PipelineModel.load(model_path))


class FarePredictor(Predictor):
    """Adds ``estimated_fare``. Uses no monetary features, so it can impute missing fares."""

    def eligible(self, trips: DataFrame) -> DataFrame:
        return drop_incomplete_rows(trips, [*ROUTE, PICKUP_TIME]).filter(
            has_plausible_miles()
        )

    def fit(self, eligible_trips: DataFrame) -> PipelineModel:
        return fit_log_linear(
            eligible_trips.filter(is_positive_finite(FARE)), self._features(), FARE
        )

    def score(self, eligible_trips: DataFrame, model: PipelineModel) -> DataFrame:
        return predict_amount(eligible_trips, self._features(), model, "estimated_fare")

    def _features(self) -> Features:
        quarter_hours = when(has_plausible_time(), col("trip_time") / 900)
        return Features(
            categories={
                "operator": col(OPERATOR),
                "year": year(PICKUP_TIME),
                "shared": flag_is_set("shared_request_flag"),
                "miles_band": log_band("trip_miles", 2),
                "time_band": log_band(quarter_hours, 2),
                "untimed": quarter_hours.isNull(),
            },
            numbers={
                "log_miles": log("trip_miles"),
                "log_time": log(quarter_hours),
                # Use distance as a proxy when the duration is missing or implausible.
                "log_untimed_miles": when(quarter_hours.isNull(), log("trip_miles")),
            },
        )


class DurationPredictor(Predictor):
    """Adds ``predicted_seconds``, using features known at pickup: route, distance and time."""

    def eligible(self, trips: DataFrame) -> DataFrame:
        trips_with_pickup_time = drop_incomplete_rows(valid_trips(trips), [PICKUP_TIME])
        return trips_with_pickup_time.filter(
            has_plausible_miles() & has_plausible_time()
        )

    def fit(self, eligible_trips: DataFrame) -> PipelineModel:
        return fit_log_linear(eligible_trips, self._features(), "trip_time")

    def score(self, eligible_trips: DataFrame, model: PipelineModel) -> DataFrame:
        return predict_amount(
            eligible_trips, self._features(), model, "predicted_seconds"
        )

    def _features(self) -> Features:
        is_weekend = (weekday(PICKUP_TIME) >= _SATURDAY).cast("int")
        return Features(
            categories={
                "origin": col(PICKUP_ID),
                "destination": col(DROPOFF_ID),
                "hour_and_weekend": hour(PICKUP_TIME) + 24 * is_weekend,
                "miles_band": log_band("trip_miles", 1),
            },
            numbers={"log_miles": log("trip_miles")},
        )


class TipPredictor(Predictor):
    """Adds the predicted ``tip_probability`` and the observed label ``tipped``."""

    def eligible(self, trips: DataFrame) -> DataFrame:
        return (
            filter_finite_fare_trips(trips)
            .filter(is_finite("tips"))
            .withColumn("tipped", col("tips") > 0)
        )

    def fit(self, eligible_trips: DataFrame) -> PipelineModel:
        return fit_logistic(eligible_trips, self._features(), col("tipped"))

    def score(self, eligible_trips: DataFrame, model: PipelineModel) -> DataFrame:
        return predict_probability(
            eligible_trips, self._features(), model, "tip_probability"
        )

    def _features(self) -> Features:
        wait_minutes = seconds_between("request_datetime", PICKUP_TIME) / 60
        return Features(
            categories={
                "operator": col(OPERATOR),
                "origin": col(PICKUP_ID),
                "shared": flag_is_set("shared_request_flag"),
                "congested": col("congestion_surcharge") > 0,
                "fare_band": log_band(FARE, 2),
                "wait_band": log_band(clamp(wait_minutes, 2.0, 16.0), 1),
            },
            numbers={},
        )


PREDICTORS = {
    "fare": FarePredictor,
    "duration": DurationPredictor,
    "tipping": TipPredictor,
}
