"""Estimate each operator's yearly rate card from the fares it charged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    sqrt,
    substring,
    var_pop,
    when,
)

from ridetally.models.plausibility import has_plausible_miles, has_plausible_time
from ridetally.operators.cleaning import filter_finite_fare_trips
from ridetally.schemas import FARE, MONTH, OPERATOR

MIN_TRIPS = 10

# Miles and minutes are treated as collinear if 1 - r^2 between them is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12
# Rounding error leaves about this fraction of the fare variance unexplained even in an exact fit.
_SUMMATION_TOLERANCE = 1e-14


def fit_rate_cards(trips: DataFrame, min_trips: int = MIN_TRIPS) -> DataFrame:
    """Fit a least-squares regression of fare on miles and minutes for each operator and year.

    All groups are fitted in one aggregation: the centred moments are merged across tasks, and the
    two normal equations are solved in closed form. The rates and ``rmse`` are null where there are
    too few trips, or where miles and minutes are collinear.
    """
    minutes = col("trip_time") / 60
    moments = (
        filter_finite_fare_trips(trips)
        .filter(has_plausible_miles() & has_plausible_time())
        .groupBy(OPERATOR, substring(MONTH, 1, 4).cast("int").alias("source_year"))
        .agg(
            count("*").alias("trip_count"),
            avg("trip_miles").alias("mean_miles"),
            avg(minutes).alias("mean_minutes"),
            avg(FARE).alias("mean_fare"),
            var_pop("trip_miles").alias("miles_miles"),
            var_pop(minutes).alias("minutes_minutes"),
            var_pop(FARE).alias("fare_fare"),
            covar_pop("trip_miles", minutes).alias("miles_minutes"),
            covar_pop("trip_miles", FARE).alias("miles_fare"),
            covar_pop(minutes, FARE).alias("minutes_fare"),
            expr(
                "min(trip_miles) < max(trip_miles) AND min(trip_time) < max(trip_time) AS vary"
            ),
        )
    )
    variance_product = expr("miles_miles * minutes_minutes")
    determinant = variance_product - expr("miles_minutes * miles_minutes")
    has_min_trips = col("trip_count") >= min_trips
    divisor = when(
        has_min_trips
        & col("vary")
        & (determinant > variance_product * _COLLINEARITY_TOLERANCE),
        determinant,
    )
    rates = {
        "per_mile": expr("miles_fare * minutes_minutes - minutes_fare * miles_minutes")
        / divisor,
        "per_minute": expr("minutes_fare * miles_miles - miles_fare * miles_minutes")
        / divisor,
    }
    residual_variance = expr(
        "fare_fare - per_mile * miles_fare - per_minute * minutes_fare"
    )
    is_exact_fit = residual_variance <= col("fare_fare") * _SUMMATION_TOLERANCE
    return moments.withColumns(rates).select(
        OPERATOR,
        "source_year",
        "trip_count",
        expr(
            "mean_fare - per_mile * mean_miles - per_minute * mean_minutes AS intercept"
        ),
        *rates,
        when(is_exact_fit, 0.0).otherwise(sqrt(residual_variance)).alias("rmse"),
    )
