"""Anomaly scores for trips whose route, distance, time, fare and pay are inconsistent.

Each measure is compared with its expected value on a log scale: distance is predicted from the
route, time from distance, and fare and pay from both distance and time. A long, expensive trip is
therefore normal, while a short, expensive one is not. If a measure is missing, the others are
predicted from the remaining regressors.
"""

import math
from functools import reduce
from itertools import combinations, combinations_with_replacement
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    isnan,
    isnull,
    lit,
    log,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from ridetally.functions.numbers import clamp, is_positive_finite
from ridetally.operators.cleaning import valid_trips
from ridetally.operators.joins import broadcast_if_small
from ridetally.operators.totals import sum_columns
from ridetally.schemas import FARE, ROUTE
from ridetally.workspace import stage

MEASURES = {
    "distance": "trip_miles",
    "time": "trip_time",
    "fare": FARE,
    "pay": "driver_pay",
}
REGRESSORS = {
    "distance": (),
    "time": ("distance",),
    "fare": ("distance", "time"),
    "pay": ("distance", "time"),
}

# Minimum number of trips needed to estimate a route's baseline distance.
MIN_ROUTE_TRIPS = 3
# A missing measure counts as this many standard deviations.
MISSING_Z_SCORE = 3.0
# An unseen route is reported as the reason unless an absolute z-score exceeds this threshold.
Z_SCORE_THRESHOLD = 2.0

# Zero and negative values have no logarithm, so they are clamped to this lower bound.
_MIN_VALUE = 0.01
# Infinity is clamped to this upper bound.
_MAX_VALUE = 1e12
# Standard deviation floor: deviations under about 1% are never anomalous, even in uniform data.
_MIN_STDDEV = 0.01
_INTERCEPT = "one"


class LinearFit(NamedTuple):
    """Regression coefficients and residual standard deviation for one measure."""

    weights: dict[str, float]
    spread: float


class TripBaseline(NamedTuple):
    """Scoring baseline. ``lines`` has a fit per subset of a measure's regressors, largest first."""

    usual_distances: DataFrame
    distance_spread: float
    lines: dict[str, list[LinearFit]]


def fit_trip_baseline(trips: DataFrame) -> TripBaseline:
    """Fit the baseline in one scan of the valid trips whose measures are all positive and finite."""
    terms = {_INTERCEPT: lit(1.0)} | {
        name: log(column) for name, column in MEASURES.items()
    }
    products = {
        _product_column_name(a, b): terms[a] * terms[b]
        for a, b in combinations_with_replacement(terms, 2)
    }
    route_sums = stage(
        valid_trips(trips)
        .filter(reduce(and_, map(is_positive_finite, MEASURES.values())))
        .groupBy(*ROUTE)
        .agg(*(F.sum(value).alias(name) for name, value in products.items()))
    )
    count = col(_product_column_name(_INTERCEPT, _INTERCEPT))
    log_distance_sum = col(_product_column_name(_INTERCEPT, "distance"))
    sum_squared_deviations = (
        col(_product_column_name("distance", "distance"))
        - log_distance_sum * log_distance_sum / count
    )
    pooled_variance = zeroifnull(
        try_divide(F.sum(sum_squared_deviations), F.sum(count - 1))
    )
    moments = (
        route_sums.select(*sum_columns(*products), pooled_variance.alias("variance"))
        .fillna(0)
        .first()
    )

    route_means = route_sums.filter(count >= MIN_ROUTE_TRIPS).select(
        *ROUTE, (log_distance_sum / count).alias("usual")
    )
    fits = {
        name: [
            _fit_regression(moments, name, subset)
            for size in range(len(regressors), -1, -1)
            for subset in combinations(regressors, size)
        ]
        for name, regressors in REGRESSORS.items()
    }
    return TripBaseline(route_means, _floored_stddev(moments.variance), fits)


def score_trips(trips: DataFrame, baseline: TripBaseline) -> DataFrame:
    """Add a ``<measure>_z`` per measure, their L2 norm as ``score``, and the worst as ``reason``.

    Every row is scored, valid or not. A null or NaN measure has a null z-score, but counts as
    :data:`MISSING_Z_SCORE` in the score and can be the reason. If a route has no baseline
    distance, the distance is compared with the baseline across all trips.
    """
    log_cols = {
        f"log_{name}": _clamped_log(column) for name, column in MEASURES.items()
    }
    z_candidates = {
        name: [_z_score(name, fit) for fit in baseline.lines[name]] for name in MEASURES
    }
    z_candidates["distance"].insert(
        0, (col("log_distance") - col("usual")) / baseline.distance_spread
    )
    z_scores = {f"{name}_z": coalesce(*z_candidates[name]) for name in MEASURES}

    abs_z_scores = [coalesce(F.abs(z), lit(MISSING_Z_SCORE)) for z in z_scores]
    max_abs_z = greatest(*abs_z_scores)
    # Check for infinite distance first: it makes the other measures look too low but is the cause.
    reasons = [
        when(col(MEASURES["distance"]) == math.inf, "distance_high"),
        when(isnull("usual") & (max_abs_z <= Z_SCORE_THRESHOLD), "unseen_route"),
    ]
    for name, z, abs_z in zip(MEASURES, map(col, z_scores), abs_z_scores):
        suffix = when(z.isNull(), "missing").when(z < 0, "low").otherwise("high")
        reasons.append(when(abs_z == max_abs_z, concat(lit(f"{name}_"), suffix)))
    return (
        trips.join(broadcast_if_small(baseline.usual_distances), list(ROUTE), "left")
        .withColumns({f"log_{_INTERCEPT}": lit(1.0), **log_cols})
        .withColumns(z_scores)
        .select(
            *trips.columns,
            *z_scores,
            sqrt(reduce(add, (abs_z * abs_z for abs_z in abs_z_scores))).alias("score"),
            coalesce(*reasons).alias("reason"),
        )
    )


def _clamped_log(column: str) -> Column:
    value = col(column).cast("double")
    is_present = value.isNotNull() & ~isnan(value)
    return when(is_present, log(clamp(value, _MIN_VALUE, _MAX_VALUE)))


def _z_score(measure: str, fit: LinearFit) -> Column:
    """Return the standardised residual, or null if the measure or any regressor is missing."""
    expected = reduce(
        add, (col(f"log_{term}") * weight for term, weight in fit.weights.items())
    )
    return (col(f"log_{measure}") - expected) / fit.spread


def _product_column_name(a: str, b: str) -> str:
    return "_by_".join(sorted([a, b]))


def _floored_stddev(variance: float) -> float:
    return math.sqrt(max(variance, _MIN_STDDEV**2))


def _fit_regression(
    moments: Row, measure: str, regressors: tuple[str, ...]
) -> LinearFit:
    terms = (_INTERCEPT, *regressors)
    gram = np.array(
        [[moments[_product_column_name(a, b)] for b in terms] for a in terms]
    )
    cross_products = np.array(
        [moments[_product_column_name(term, measure)] for term in terms]
    )
    weights = np.linalg.lstsq(gram, cross_products)[0]
    residual_sum_squares = moments[_product_column_name(measure, measure)] - float(
        weights @ cross_products
    )
    trip_count = max(moments[_product_column_name(_INTERCEPT, _INTERCEPT)], 1)
    return LinearFit(
        dict(zip(terms, weights.tolist(), strict=True)),
        _floored_stddev(residual_sum_squares / trip_count),
    )
