"""Linear and logistic models trained on all trips in a single scan.

Trips with the same categories and similar numeric features are aggregated into weighted bins, and
MLlib iterates over the bins only. Every level of a category, including null, has its own
coefficient. A level unseen in training has no effect, which matches the regularisation prior.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    exp,
    explode,
    floor,
    lit,
    log,
    zeroifnull,
)

from ridetally.functions.numbers import clamp
from ridetally.models import convergence
from ridetally.schemas import DOUBLE, schema_of
from ridetally.sources.frames import create_small_dataframe
from ridetally.workspace import checkpoint

# Numeric features are log-scaled, so values in a bin are within about an eighth of each other.
BINS_PER_UNIT = 8

# Ridge penalty strength, as the equivalent number of trips that show no effect.
_PRIOR_TRIPS = 3.0
# Weight of the featureless anchor rows that keep the fit defined when there is no training data.
_ANCHOR_WEIGHT = 1e-3
_LOG_LIMIT = 700.0
_TOLERANCE = 1e-7


class Features(NamedTuple):
    categories: Mapping[str, Column]
    numbers: Mapping[str, Column]

    def add_to(self, trips: DataFrame) -> DataFrame:
        return self.encode(trips.withColumns({**self.categories, **self.numbers}))

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode categorical features as a ``levels`` array and zero-fill null numeric features."""
        levels = [concat_ws("=", lit(name), col(name)) for name in self.categories]
        numeric_cols = {name: zeroifnull(name) for name in self.numbers}
        return df.withColumns({"levels": array(*levels), **numeric_cols})


def fit_log_linear(
    trips: DataFrame, features: Features, target_col: str
) -> PipelineModel:
    """Regress the logarithm of a positive ``target_col``, so that effects are multiplicative."""
    # A small L1 penalty selects the solver that can handle a level shared by every trip.
    regression = LinearRegression(elasticNetParam=0.001)
    return _fit(
        regression,
        _aggregate_bins(trips, features, log(target_col)),
        features,
        anchors=[0.0],
    )


def fit_logistic(
    trips: DataFrame, features: Features, outcome: Column
) -> PipelineModel:
    """Fit a logistic regression for the probability that ``outcome`` is true."""
    label = outcome.cast("double")
    bins = _aggregate_bins(trips, features, label, split_by=[label])
    return _fit(LogisticRegression(tol=1e-5), bins, features, anchors=[0.0, 1.0])


def predict_amount(
    trips: DataFrame, features: Features, model: PipelineModel, output_col: str
) -> DataFrame:
    """Add the positive, finite prediction of a :func:`fit_log_linear` model."""
    amount = exp(clamp(col("prediction"), -_LOG_LIMIT, _LOG_LIMIT))
    return model.transform(features.add_to(trips)).select(
        *trips.columns, amount.alias(output_col)
    )


def predict_probability(
    trips: DataFrame, features: Features, model: PipelineModel, output_col: str
) -> DataFrame:
    """Add the positive-class probability predicted by a :func:`fit_logistic` model."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(features.add_to(trips)).select(
        *trips.columns, probability.alias(output_col)
    )


def _aggregate_bins(
    trips: DataFrame, features: Features, label: Column, split_by: Sequence[Column] = ()
) -> DataFrame:
    categories = [value.alias(name) for name, value in features.categories.items()]
    bin_indices = [floor(value * BINS_PER_UNIT) for value in features.numbers.values()]
    means = [avg(value).alias(name) for name, value in features.numbers.items()]
    return (
        trips.groupBy(*categories, *bin_indices, *split_by)
        .agg(
            avg(label).alias("label"), count("*").cast("double").alias("weight"), *means
        )
        .select(
            "label",
            "weight",
            *(col(name).cast("string") for name in features.categories),
            *features.numbers,
        )
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    bins: DataFrame,
    features: Features,
    anchors: Sequence[float],
) -> PipelineModel:
    anchor_rows = [(label, _ANCHOR_WEIGHT) for label in anchors]
    anchor_df = create_small_dataframe(
        bins.sparkSession, anchor_rows, schema_of(label=DOUBLE, weight=DOUBLE)
    )
    bins = checkpoint(
        features.encode(bins.unionByName(anchor_df, allowMissingColumns=True))
    )
    (trip_count,) = bins.select(F.sum("weight")).first()
    estimator.setParams(
        weightCol="weight",
        regParam=_PRIOR_TRIPS / trip_count,
        standardization=False,
        tol=_TOLERANCE,
        maxIter=convergence.GIVE_UP_AFTER,
    )
    # One level per coefficient. Their number depends on zones and time buckets, not on trip count.
    levels = sorted(
        level for (level,) in bins.select(explode("levels")).distinct().collect()
    )
    vectorizer = CountVectorizerModel.from_vocabulary(levels, "levels", "indicators")
    assembler = VectorAssembler(
        inputCols=["indicators", *features.numbers], outputCol="features"
    )
    model = Pipeline(stages=[vectorizer, assembler, estimator]).fit(bins)
    convergence.require_convergence(
        type(estimator).__name__, model.stages[-1].summary.totalIterations
    )
    return model
