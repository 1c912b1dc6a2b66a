"""Tests that sketch and sampling estimates stay within their documented error bounds."""

import math
import statistics
from collections import Counter, defaultdict

import pytest

from ridetally.approximate import queries, sampling, sketches
from ridetally.schemas import ZONES_SCHEMA
from tests.support import (
    assert_rows_equal,
    get_data_file_mtimes,
    create_df,
    collect_rows,
    select,
    make_trip,
)


def get_fares_by_borough(data_dir):
    fares = defaultdict(list)
    finite_fares_clause = "FROM labelled WHERE isfinite(base_passenger_fare)"
    for borough, fare in select(
        data_dir, f"SELECT pickup_borough, base_passenger_fare {finite_fares_clause}"
    ):
        fares[borough].append(fare)
    return {borough: sorted(values) for borough, values in fares.items()}


def test_fare_quantiles_are_within_rank_error_bounds(spark, data_dir):
    fares = get_fares_by_borough(data_dir)
    result = collect_rows(queries.approx_fare_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in result) == Counter(
        (b, len(v)) for b, v in fares.items()
    )
    for borough, count, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                fares[borough][min_rank - 1] <= estimate <= fares[borough][max_rank - 1]
            )


def test_distinct_routes_are_within_five_percent(spark, data_dir):
    exact_counts = select(
        data_dir,
        """SELECT period, count(*), count(DISTINCT (pulocationid, dolocationid))
           FROM (SELECT *, unnest([source_month, source_month[:4], 'all']) AS period FROM valid)
           GROUP BY period""",
    )
    result = collect_rows(queries.approx_distinct_routes(spark, data_dir))
    for actual_row, expected_row in zip(
        sorted(result), sorted(exact_counts), strict=True
    ):
        assert actual_row[:2] == expected_row[:2]
        assert actual_row[2] == pytest.approx(expected_row[2], rel=0.05, abs=2)


def test_new_monthly_sketches_merge_with_stored_sketches(spark, tmp_path):
    initial_batch = [
        make_trip(1, 2, month="2020-12"),
        make_trip(2, 1, month="2020-12"),
        make_trip(5, 5, month="2021-02"),
    ]
    sketches.store_route_sketches(create_df(spark, initial_batch), str(tmp_path))
    december_mtimes = get_data_file_mtimes(
        tmp_path / "route_sketches.parquet" / "source_month=2020-12"
    )

    incremental_batch = [
        make_trip(1, 2),
        make_trip(1, 3),
        make_trip(5, 5, fare=0.0, month="2021-02"),
    ]
    sketches.store_route_sketches(create_df(spark, incremental_batch), str(tmp_path))

    assert (
        december_mtimes
        and december_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    )
    assert_rows_equal(
        sketches.distinct_routes(spark, str(tmp_path)),
        [
            ("2020-12", 2, 2),
            ("2020", 2, 2),
            ("2021-01", 2, 2),
            ("2021", 2, 2),
            ("all", 4, 3),
        ],
    )


def test_sampled_summary_is_within_error_bounds(spark, data_dir):
    fares = get_fares_by_borough(data_dir)
    result = collect_rows(queries.sampled_borough_summary(spark, data_dir))
    assert {b for b, values in fares.items() if len(values) >= 1000} <= {
        row[0] for row in result
    }
    for borough, sample_size, estimated_trips, mean in result:
        values = fares[borough]
        assert (
            estimated_trips == 10 * sample_size
            and sample_size <= len(values)
            and values[0] <= mean <= values[-1]
        )
        if len(values) >= 1000:
            sqrt_n = math.sqrt(len(values))
            assert abs(estimated_trips - len(values)) <= 15 * sqrt_n
            assert (
                abs(mean - statistics.fmean(values))
                <= 25 * statistics.stdev(values) / sqrt_n
            )


def test_stratified_sample_draws_exact_quotas_from_population(spark, data_dir):
    population = select(
        data_dir,
        """SELECT source_month, pickup_borough, pickup_datetime, pulocationid, dolocationid,
                  base_passenger_fare FROM labelled""",
    )
    result = collect_rows(queries.stratified_trip_sample(spark, data_dir))
    assert Counter(row[:5] for row in result) == Counter(
        (*stratum, i + 1, size, size / math.ceil(size / 100))
        for stratum, size in Counter(row[:2] for row in population).items()
        for i in range(math.ceil(size / 100))
    )
    assert Counter(row[:2] + row[5:] for row in result) <= Counter(population)


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    months = [f"{year}-01" for year in range(1800, 2200)]
    trips_df = create_df(
        spark, [make_trip(fare=float(n), month=m) for m in months for n in range(1, 11)]
    )

    def draw_sample(seed):
        sample_df = sampling.stratified_sample(
            trips_df, create_df(spark, [], ZONES_SCHEMA), one_in=5, seed=seed
        )
        return sorted(
            collect_rows(sample_df.select("source_month", "base_passenger_fare"))
        )

    first_sample = draw_sample(1)
    assert first_sample == draw_sample(1) != draw_sample(2)
    fare_counts = Counter(fare for _, fare in first_sample)
    assert all(50 <= fare_counts[fare] <= 110 for fare in range(1, 11))


def test_sample_is_unchanged_by_smaller_shortlist_margin_and_band_size(
    spark, monkeypatch
):
    months = [f"2021-{month:02}" for month in range(1, 13)]
    trips_df = create_df(
        spark,
        [make_trip(fare=float(n), month=m) for m in months for n in range(1, 201)],
    )

    def draw_sample():
        return sampling.stratified_sample(
            trips_df, create_df(spark, [], ZONES_SCHEMA), one_in=10
        )

    expected = collect_rows(draw_sample())
    monkeypatch.setattr(sampling, "SHORTLIST_MARGIN", 0.2)
    monkeypatch.setattr(sampling, "TRIPS_PER_BAND", 3)
    assert len(expected) == 12 * 20
    assert_rows_equal(draw_sample(), expected)
