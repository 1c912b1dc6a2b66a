"""Random sampling of valid trips. Results are deterministic for a given seed and input files."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    rand,
    sqrt,
    zeroifnull,
)

from ridetally.functions.numbers import ceil_div, clamp
from ridetally.operators.bands import BAND, Bands
from ridetally.operators.cleaning import filter_finite_fare_trips, valid_trips
from ridetally.operators.joins import broadcast_if_small, join_null_safe
from ridetally.operators.lookup import PICKUP, with_pickup_labels
from ridetally.operators.totals import totals_by_label
from ridetally.schemas import FARE, MONTH
from ridetally.workspace import checkpoint, stage

DEFAULT_SEED = 2020
STRATUM_COLUMNS = (MONTH, PICKUP.borough)

# Initial oversampling margin, in standard deviations above a stratum's target sample size.
SHORTLIST_MARGIN = 6.0
TRIPS_PER_BAND = 100_000


def estimate_borough_summary(
    trips: DataFrame, zones: DataFrame, one_in: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate trip count and mean fare per pickup borough from a ``1 / one_in`` random sample."""
    sampled = filter_finite_fare_trips(trips).sample(fraction=1 / one_in, seed=seed)
    # Floating-point error can push the mean of identical fares slightly outside [min, max].
    mean = clamp(avg(FARE), F.min(FARE), F.max(FARE))
    return (
        with_pickup_labels(sampled, zones)
        .groupBy(PICKUP.borough)
        .agg(
            count("*").alias("sample_count"),
            (count("*") * one_in).alias("trip_estimate"),
            mean.alias("avg_fare_estimate"),
        )
    )


def stratified_sample(
    trips: DataFrame, zones: DataFrame, one_in: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``ceil(stratum_size / one_in)`` valid trips per month and borough.

    Each trip gets a random sort key (``lot``), and the smallest keys in each stratum are selected.
    Only a candidate set slightly larger than the sample is shuffled. Candidates are ranked in
    buckets to avoid sorting a large stratum in a single task. ``weight`` is the sampling weight:
    the number of trips that each sampled row represents.
    """
    stratum_sizes = totals_by_label(trips, zones, STRATUM_COLUMNS).withColumnRenamed(
        "trip_count", "stratum_size"
    )
    sample_size = ceil_div(col("stratum_size"), one_in)
    strata = stage(
        stratum_sizes.select(
            *STRATUM_COLUMNS, "stratum_size", sample_size.alias("quota")
        )
    )
    population = with_pickup_labels(
        valid_trips(trips).withColumn("lot", rand(seed)), zones
    )
    candidates = _prefilter_candidates(population.drop(PICKUP.zone), strata)

    buckets = Bands(STRATUM_COLUMNS)
    bucket_counts = candidates.groupBy(*buckets.columns).count()
    offsets = bucket_counts.select(
        *buckets.columns, buckets.carried_in("count").alias("before")
    )
    return (
        join_null_safe(candidates, offsets, buckets.columns)
        .withColumn("draw_no", col("before") + buckets.running_sum(lit(1), "lot"))
        .filter("draw_no <= quota")
        .select(
            *STRATUM_COLUMNS,
            "draw_no",
            "stratum_size",
            expr("stratum_size / quota").alias("weight"),
            *trips.drop(MONTH).columns,
        )
    )


def _prefilter_candidates(population: DataFrame, strata: DataFrame) -> DataFrame:
    """Return the rows with the smallest random keys, at least ``quota`` per stratum.

    The random key multiplied by the stratum size approximates a trip's rank. In the unlikely event
    that the threshold leaves a stratum with too few candidates, retry with a wider margin.
    """
    population = join_null_safe(population, broadcast_if_small(strata), STRATUM_COLUMNS)
    estimated_rank = col("lot") * col("stratum_size")
    bucketed = population.withColumn(BAND, floor(estimated_rank / TRIPS_PER_BAND))
    for attempt in itertools.count():
        threshold = (sqrt("quota") + SHORTLIST_MARGIN * 2**attempt / 2) ** 2
        candidates = checkpoint(bucketed.filter(estimated_rank <= threshold))
        candidate_counts = join_null_safe(
            strata,
            candidates.groupBy(*STRATUM_COLUMNS).count(),
            STRATUM_COLUMNS,
            "left",
        )
        if candidate_counts.filter(zeroifnull("count") < col("quota")).isEmpty():
            return candidates
