"""Tests comparing models with exact solutions and with simple baselines on held-out months."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, when

from ridetally.models import convergence, kmeans, queries, unusual_trips
from ridetally.models.predictors import DurationPredictor, FarePredictor, TipPredictor
from ridetally.sources.folder import DataFolder
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    select,
    make_trip,
    write_tables,
)

VALID_MILES_FILTER = "trip_miles > 0 AND trip_miles <= 100"
VALID_TRIP_FILTER = f"{VALID_MILES_FILTER} AND trip_time BETWEEN 1 AND 14400"
LEARNT = "source_month < '2022-07'"
SCORED = "source_month >= '2022-07'"
BASE_TRIP_COLUMNS = "pickup_datetime, pulocationid, dolocationid"


def test_fare_rates_match_least_squares(spark, data_dir):
    groups = defaultdict(list)
    for operator, year, *values in select(
        data_dir,
        f"""SELECT hvfhs_license_num, source_month[:4]::INT, 1, trip_miles, trip_time / 60,
                   base_passenger_fare FROM priced WHERE {VALID_TRIP_FILTER}""",
    ):
        groups[operator, year].append(values)
    result = collect_rows(queries.fit_fare_rates(spark, data_dir))
    assert Counter(row[:3] for row in result) == Counter(
        (*k, len(v)) for k, v in groups.items()
    )
    for operator, year, count, *fitted in result:
        samples = np.array(groups[operator, year])
        features, fares = samples[:, :3], samples[:, 3]
        rates, _, rank, _ = np.linalg.lstsq(features, fares)
        if count < 10 or rank < 3:
            assert fitted == [None] * 4
        else:
            rmse = math.sqrt(np.mean((features @ rates - fares) ** 2))
            assert fitted == pytest.approx([*rates, rmse], rel=1e-7, abs=1e-9)


def test_fare_rates_fit_exact_data_and_are_null_for_degenerate_data(spark, tmp_path):
    cases = {
        "exact": [(n * 0.7, 60 * n * n) for n in range(1, 13)],
        "nine trips": [(n * 0.7, 60 * n * n) for n in range(1, 10)],
        "one distance": [(0.1, 60 * n) for n in range(1, 13)],
        "one speed": [(n * 0.1, 30 + 17 * n) for n in range(1, 13)],
    }
    trips = [
        make_trip(
            fare=2.5 + 1.5 * miles + 0.5 * seconds / 60,
            trip_miles=miles,
            trip_time=seconds,
            hvfhs_license_num=name,
        )
        for name, samples in cases.items()
        for miles, seconds in samples
    ]
    assert_rows_equal(
        queries.fit_fare_rates(spark, write_tables(tmp_path, trips=trips)),
        [
            (
                name,
                2021,
                len(samples),
                *((2.5, 1.5, 0.5, 0.0) if name == "exact" else [None] * 4),
            )
            for name, samples in cases.items()
        ],
    )


def get_labels_and_predictions(result, expected_inputs):
    """Assert the expected trips were scored; return labels and predictions (last two columns)."""
    table = result.toArrow()
    assert_rows_equal(table.remove_column(table.num_columns - 1), expected_inputs)
    labels, predictions = (
        np.array(c.to_pylist(), dtype=float) for c in table.columns[-2:]
    )
    assert np.isfinite(predictions).all()
    return labels, predictions


def test_fare_predictions_beat_median_baseline(spark, data_dir, sample_dir):
    eligible_sql = f"""FROM trips WHERE {VALID_MILES_FILTER} AND pickup_datetime IS NOT NULL
                 AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL"""
    holdout_sql = f"{eligible_sql} AND {SCORED}"
    fares, predictions = get_labels_and_predictions(
        queries.estimate_fares(spark, data_dir),
        select(
            data_dir,
            f"SELECT {BASE_TRIP_COLUMNS}, trip_miles, base_passenger_fare {holdout_sql}",
        ),
    )
    assert (predictions > 0).all()
    if data_dir == sample_dir:
        train_sql = f"FROM priced WHERE {LEARNT}"
        [(median,)] = select(
            data_dir, f"SELECT median(base_passenger_fare) {train_sql}"
        )
        is_valid = np.isfinite(fares) & (fares > 0)
        assert (
            np.abs(predictions - fares)[is_valid].mean()
            < 0.4 * np.abs(median - fares)[is_valid].mean()
        )


def test_duration_predictions_beat_constant_speed_baseline(spark, data_dir, sample_dir):
    eligible_sql = (
        f"FROM valid WHERE {VALID_TRIP_FILTER} AND pickup_datetime IS NOT NULL"
    )
    holdout_sql = f"{eligible_sql} AND {SCORED}"
    seconds, predictions = get_labels_and_predictions(
        queries.predict_trip_duration(spark, data_dir),
        select(
            data_dir, f"SELECT {BASE_TRIP_COLUMNS}, trip_miles, trip_time {holdout_sql}"
        ),
    )
    assert (predictions > 0).all()
    if data_dir == sample_dir:
        pace_sql = (
            f"(SELECT sum(trip_time) / sum(trip_miles) {eligible_sql} AND {LEARNT})"
        )
        error_sql = f"abs(trip_miles * {pace_sql} - trip_time)"
        [(baseline_mae,)] = select(data_dir, f"SELECT avg({error_sql}) {holdout_sql}")
        assert np.abs(predictions - seconds).mean() < 0.5 * baseline_mae


def test_tip_probabilities_meet_auc_and_calibration_thresholds(
    spark, data_dir, sample_dir
):
    holdout_sql = f"FROM priced WHERE isfinite(tips) AND {SCORED}"
    tipped, probabilities = get_labels_and_predictions(
        queries.predict_tipping(spark, data_dir),
        select(
            data_dir,
            f"SELECT {BASE_TRIP_COLUMNS}, base_passenger_fare, tips > 0 {holdout_sql}",
        ),
    )
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    if data_dir == sample_dir:
        mean_rank = pd.Series(probabilities).rank()[tipped == 1].mean()
        roc_auc = (mean_rank - (tipped.sum() + 1) / 2) / (tipped == 0).sum()
        assert roc_auc > 0.63
        assert probabilities.mean() == pytest.approx(tipped.mean(), abs=0.03)


@pytest.mark.parametrize(
    ("predictor", "target"),
    [
        (FarePredictor(), "base_passenger_fare"),
        (DurationPredictor(), "trip_time"),
        (TipPredictor(), "tips"),
    ],
)
def test_holdout_labels_do_not_leak_into_saved_model(
    spark, awkward_dir, tmp_path, predictor, target
):
    trips = DataFolder(spark, awkward_dir).trips()
    perturbed_df = trips.withColumn(
        target, when(expr(SCORED), 77).otherwise(col(target))
    )
    baseline_predictions = predictor.train_and_score(trips, str(tmp_path / "honest"))
    predictor.train_and_score(perturbed_df, str(tmp_path / "falsified"))

    predictions = predictor.score_with_saved(
        trips.where(SCORED), str(tmp_path / "falsified")
    )

    expected = [row[-1] for row in collect_rows(baseline_predictions)]
    assert expected and [row[-1] for row in collect_rows(predictions)] == pytest.approx(
        expected, rel=1e-4
    )


@pytest.mark.parametrize("predictor", [FarePredictor(), TipPredictor()])
def test_scoring_works_with_single_training_row(spark, tmp_path, predictor):
    trip_fields = {
        "pickup_datetime": datetime(2021, 1, 1),
        "trip_miles": 2.0,
        "tips": 0.0,
    }
    trips = create_df(
        spark,
        [
            make_trip(**trip_fields),
            make_trip(2**50, -3, month="2022-08", **trip_fields),
        ],
    )
    [scored_row] = collect_rows(
        predictor.train_and_score(trips, str(tmp_path / "model"))
    )
    assert 0 < scored_row[-1] < 20


def test_scoring_works_in_session_with_observed_metrics(spark, awkward_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    assert collect_rows(queries.predict_tipping(session, awkward_dir))


def get_validated_clusters(spark, data_dir):
    """Assert the clustering converged; return the demand profiles and total squared distance."""
    counts = defaultdict(lambda: np.zeros(24))
    pickups_sql = "FROM valid WHERE pickup_datetime IS NOT NULL"
    for location, hour in select(
        data_dir, f"SELECT pulocationid, hour(pickup_datetime) {pickups_sql}"
    ):
        counts[location][hour] += 1
    profiles = {
        location: hourly_counts / hourly_counts.sum()
        for location, hourly_counts in counts.items()
    }
    result = sorted(collect_rows(queries.cluster_location_demand(spark, data_dir)))
    assert [row[:2] for row in result] == [
        (location, counts[location].sum()) for location in sorted(counts)
    ]

    members = defaultdict(list)
    for location, _, cluster, _ in result:
        members[cluster].append(location)
    assert all(cluster == min(locations) for cluster, locations in members.items())
    assert len(members) == min(
        4, len({tuple(profile) for profile in profiles.values()})
    )
    centroids = {
        c: np.mean([profiles[loc] for loc in locations], axis=0)
        for c, locations in members.items()
    }
    for location, _, cluster, distance in result:
        distances = {
            c: np.linalg.norm(profiles[location] - centroid)
            for c, centroid in centroids.items()
        }
        assert distance == pytest.approx(distances[cluster], abs=1e-9)
        assert distance <= min(distances.values()) + 1e-6
    return np.array(list(profiles.values())), sum(row[3] ** 2 for row in result)


def make_pickups(hours_by_location):
    return [
        make_trip(location, pickup_datetime=datetime(2021, 1, 1, hour))
        for location, hours in enumerate(hours_by_location)
        for hour in hours
    ]


def test_clustering_converges(spark, data_dir):
    get_validated_clusters(spark, data_dir)


def test_clustering_cost_is_near_brute_force_optimum(spark, tmp_path):
    rng = random.Random(5)
    trips = make_pickups(rng.choices(range(5), k=rng.randint(1, 9)) for _ in range(8))
    profiles, cost = get_validated_clusters(spark, write_tables(tmp_path, trips=trips))
    assignments = (
        np.array((0, *rest)) for rest in itertools.product(range(4), repeat=7)
    )
    min_cost = min(
        sum(
            profiles[labels == c].var(axis=0).sum() * (labels == c).sum()
            for c in set(labels)
        )
        for labels in assignments
    )
    assert cost <= 1.1 * min_cost


def test_fewer_distinct_profiles_give_fewer_clusters(spark, tmp_path):
    trips = make_pickups([[8], [8, 8], [8, 17], [17, 8, 8, 17], [8, 8, 8]])
    _, cost = get_validated_clusters(spark, write_tables(tmp_path, trips=trips))
    assert cost == 0


def test_kmeans_restarts_share_data_passes_and_raise_if_not_converged(
    spark, monkeypatch
):
    points = spark.range(30).selectExpr("array(id % 3 * 1000D + id % 2, 5D) AS place")
    calls, original_means = [], kmeans._means
    monkeypatch.setattr(
        kmeans, "_means", lambda *args: calls.append(args) or original_means(*args)
    )
    centroids = kmeans.fit_centres(points, "place", k=3, starts=20)
    assert sorted(centroids) == [[0.5, 5], [1000.5, 5], [2000.5, 5]] and len(calls) == 2
    monkeypatch.setattr(convergence, "GIVE_UP_AFTER", 2)
    with pytest.raises(convergence.NotConvergedError):
        kmeans.fit_centres(points, "place", k=3, starts=2)


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, sample_dir):
    cutoff = date(2022, 10, 1)
    pickups_sql = "FROM labelled WHERE pickup_datetime IS NOT NULL"
    counts = Counter(
        select(data_dir, f"SELECT pickup_borough, pickup_datetime::DATE {pickups_sql}")
    )
    days = [cutoff + timedelta(days=n) for n in range(28)]
    known_boroughs = {borough for borough, day in counts if day < cutoff}
    result = collect_rows(queries.forecast_borough_demand(spark, data_dir))
    assert Counter(row[:3] for row in result) == Counter(
        (borough, day, counts[borough, day])
        for borough in known_boroughs
        for day in days
    )
    assert all(0 <= row[3] < math.inf for row in result)
    if data_dir == sample_dir:
        last_week = {
            day: cutoff + timedelta(days=n % 7 - 7) for n, day in enumerate(days)
        }
        baseline_error = sum(
            abs(counts[b, last_week[day]] - actual) for b, day, actual, _ in result
        )
        assert (
            sum(abs(forecast - actual) for *_, actual, forecast in result)
            < baseline_error
        )


def test_forecast_ignores_outage_and_holdout_days(spark, tmp_path):
    def make_daily_trips(day, count):
        return [
            make_trip(pickup_datetime=datetime(2022, 10, 1, 9) + timedelta(days=day))
        ] * count

    counts = {day: 9 if day % 7 == 0 else 2 for day in range(-40, 0)} | {-7: 0, 0: 500}
    trips = [
        row for day, count in counts.items() for row in make_daily_trips(day, count)
    ]
    result = queries.forecast_borough_demand(spark, write_tables(tmp_path, trips=trips))
    forecasts = [row[3] for row in sorted(collect_rows(result), key=lambda row: row[1])]
    assert forecasts == pytest.approx([9, 2, 2, 2, 2, 2, 2] * 4)


def test_every_row_has_finite_anomaly_score(spark, data_dir):
    scores = queries.score_unusual_trips(spark, data_dir).toArrow()["score"].to_pylist()
    assert [(len(scores),)] == select(data_dir, "SELECT count(*) FROM trips")
    assert all(0 <= score < math.inf for score in scores)


def test_injected_anomalies_score_high_with_expected_reason(spark, sample_dir):
    trips = DataFolder(spark, sample_dir).trips()
    baseline = unusual_trips.fit_trip_baseline(trips.where(LEARNT))
    holdout_df = trips.where(
        f"{SCORED} AND {VALID_TRIP_FILTER} AND base_passenger_fare BETWEEN 1 AND 500"
    )
    original_scores = (
        unusual_trips.score_trips(holdout_df, baseline)
        .select("score")
        .toPandas()["score"]
    )
    for column, factor, reason in [
        ("base_passenger_fare", 6, "fare_high"),
        ("driver_pay", 0.1, "pay_low"),
    ]:
        perturbed_df = holdout_df.withColumn(column, col(column) * factor)
        scored = (
            unusual_trips.score_trips(perturbed_df, baseline)
            .select("score", "reason")
            .toPandas()
        )
        assert (scored["score"] > original_scores.quantile(0.97)).mean() > 0.95
        assert (scored["reason"] == reason).mean() > 0.95


def test_anomalies_are_detected_despite_null_or_non_finite_values(spark, sample_dir):
    trips = DataFolder(spark, sample_dir).trips()
    baseline = unusual_trips.fit_trip_baseline(trips)
    original_scores = (
        unusual_trips.score_trips(trips, baseline).select("score").toPandas()["score"]
    )
    base_trip = make_trip(
        998, 999, 17.0, trip_miles=3.0, trip_time=900, driver_pay=13.0
    )
    cases = [
        ({"base_passenger_fare": 1e6, "trip_miles": None}, "fare_high"),
        ({"base_passenger_fare": 1e6, "trip_time": None}, "fare_high"),
        ({"base_passenger_fare": math.inf}, "fare_high"),
        ({"trip_miles": math.inf}, "distance_high"),
        ({"driver_pay": math.nan}, "pay_missing"),
        ({}, "unseen_route"),
    ]
    anomalous_df = create_df(spark, [base_trip | overrides for overrides, _ in cases])
    scored = (
        unusual_trips.score_trips(anomalous_df, baseline)
        .select("score", "reason")
        .collect()
    )
    assert [row.reason for row in scored] == [reason for _, reason in cases]
    assert all(
        original_scores.quantile(0.97) < row.score < math.inf for row in scored[:4]
    )


def test_fit_converges_within_tolerance_or_raises(spark, sample_dir, monkeypatch):
    predictor = TipPredictor()
    trips = predictor.eligible(DataFolder(spark, sample_dir).trips())
    losses = predictor.fit(trips).stages[-1].summary.objectiveHistory
    assert len(losses) < convergence.GIVE_UP_AFTER and losses[-2] - losses[-1] < 1e-7
    monkeypatch.setattr(convergence, "GIVE_UP_AFTER", 3)
    with pytest.raises(convergence.NotConvergedError):
        predictor.fit(trips)


def test_each_pickup_location_has_its_own_coefficient(spark):
    trip_fields = {"trip_miles": 2.0, "pickup_datetime": datetime(2021, 1, 4)}
    trips = create_df(
        spark,
        [make_trip(i, trip_time=300 + i % 7 * 200, **trip_fields) for i in range(300)]
        * 300,
    )
    predictor = DurationPredictor()
    scored = predictor.score(trips.distinct(), predictor.fit(trips))
    assert scored.where("abs(predicted_seconds / trip_time - 1) > 0.05").count() == 0


def test_forecast_uses_history_older_than_four_weeks(spark, tmp_path):
    def get_mean_forecast(old_count):
        days = [
            day for day in range(-84, 0) for _ in range(old_count if day < -28 else 2)
        ]
        trips = [
            make_trip(pickup_datetime=datetime(2022, 10, 1) + timedelta(day))
            for day in days
        ]
        data_dir = write_tables(tmp_path / str(old_count), trips=trips)
        return (
            queries.forecast_borough_demand(spark, data_dir)
            .agg(avg("forecast"))
            .first()[0]
        )

    assert get_mean_forecast(2) == pytest.approx(2) and 2.5 < get_mean_forecast(8) < 5
