"""Multi-start k-means: each pass over the points updates every run that has not yet converged.

Only the centres are collected to the driver, ``k`` per run, regardless of the number of points.
"""

import json
import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    expr,
    from_json,
    inline,
    lit,
    log,
    min_by,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from ridetally.models import convergence

Centres = list[list[float]]

_TOLERANCE = 1e-12


def fit_centres(points: DataFrame, column: str, k: int, starts: int) -> Centres:
    """Return the best run's centres: fewest empty clusters, then lowest sum of squared distances.

    ``column`` must contain equal-length arrays of doubles, at least ``k`` of them distinct.
    """
    points = points.select(col(column).alias("point"))
    centres = _init_centres(points, k, starts)
    active_runs, run_scores, iteration = set(centres), {}, 0
    while active_runs:
        iteration += 1
        convergence.require_convergence("k-means", iteration)
        run_scores |= {run: (k, 0.0) for run in active_runs}
        clusters, active_runs = (
            _means(points, {run: centres[run] for run in active_runs}),
            set(),
        )
        for run, cluster_id, mean, cost in clusters:
            if math.dist(mean, centres[run][cluster_id]) > _TOLERANCE:
                centres[run][cluster_id] = mean
                active_runs.add(run)
            empty_count, total_cost = run_scores[run]
            run_scores[run] = (empty_count - 1, total_cost + cost)
    return centres[min(centres, key=run_scores.get)]


def nearest_centre(column: str, centres: Centres) -> Column:
    """Return the index of the centre nearest to each point. Ties go to the lowest index."""
    return _nearest(column, _nested_literal(centres, "array<array<double>>"))["number"]


def _init_centres(points: DataFrame, k: int, starts: int) -> dict[int, Centres]:
    """Initialise each run's centres with k-means++ (Arthur and Vassilvitskii, 2007).

    Weighted sampling picks the point with the smallest exponential variate, whose rate is the
    point's squared distance to the nearest centre already chosen.
    """
    centres = {run: [] for run in range(starts)}
    for step in range(k):
        uniform = (
            shiftrightunsigned(xxhash64("point", "start", lit(step)), 12) + 0.5
        ) / 2.0**52
        rate = _nearest("point", "centres")["square"] if step else lit(1.0)
        sampled_point = min_by("point", try_divide(-log(uniform), rate))
        for run, point in (
            _explode_by_start(points, centres)
            .groupBy("start")
            .agg(sampled_point)
            .collect()
        ):
            centres[run].append(point)
    return centres


def _means(points: DataFrame, centres: dict[int, Centres]) -> list[Row]:
    """Return the mean and total squared distance to the centre, per run and non-empty cluster."""
    dimensions = len(next(iter(centres.values()))[0])
    mean = expr(f"array({', '.join(f'avg(point[{i}])' for i in range(dimensions))})")
    return (
        _explode_by_start(points, centres)
        .select("start", "point", inline(array(_nearest("point", "centres"))))
        .groupBy("start", "number")
        .agg(mean, F.sum("square"))
        .collect()
    )


def _explode_by_start(points: DataFrame, centres: dict[int, Centres]) -> DataFrame:
    runs = (
        {"start": run, "centres": run_centres} for run, run_centres in centres.items()
    )
    runs_literal = _nested_literal(
        runs, "array<struct<start: int, centres: array<array<double>>>>"
    )
    return points.select("point", inline(runs_literal))


def _nearest(point_col: str, centres: Column | str) -> Column:
    def compute_indexed_distance(centre: Column, index: Column) -> Column:
        squared_diffs = zip_with(point_col, centre, lambda x, y: (x - y) * (x - y))
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_distance.alias("square"), index.alias("number"))

    return array_min(transform(centres, compute_indexed_distance))


def _nested_literal(values: Iterable, schema: str) -> Column:
    """Build a nested literal from one JSON string to avoid a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), schema)
