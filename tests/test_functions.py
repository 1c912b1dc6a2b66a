"""Test column expressions and small DataFrame operators."""

import math
import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql.functions import col

from ridetally.functions import numbers, times
from ridetally.operators import cleaning, lookup, quantiles
from ridetally.operators.totals import count_trips
from ridetally.schemas import (
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    ZONES_SCHEMA,
    schema_of,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    make_trip,
    make_zone_rows,
)


def evaluate(spark, column_fn, data_type, values):
    input_df = create_df(spark, [(value,) for value in values], schema_of(x=data_type))
    return [result for (result,) in collect_rows(input_df.select(column_fn(col("x"))))]


def test_half_even_and_half_up_rounding(spark):
    means = [10.125, 10.135, 8.345, 1.005, 0.285, 2.5, 1e17, math.inf]
    pandas_rounded = list(pd.Series(means).round(2))
    assert evaluate(spark, numbers.round_half_even, DOUBLE, means) == pandas_rounded
    assert evaluate(spark, numbers.round_half_even, DOUBLE, [1e308, None]) == [
        1e308,
        None,
    ]
    assert evaluate(spark, numbers.round_half_up, DOUBLE, [10.125, math.inf]) == [
        10.13,
        math.inf,
    ]


def test_ceil_div_is_exact_for_large_counts(spark):
    counts = [0, 1, 100, 101, 10**17 + 1]
    result = evaluate(spark, lambda count: numbers.ceil_div(count, 100), LONG, counts)
    assert result == [0, 1, 1, 2, 10**15 + 1]


def test_month_arithmetic_crosses_year_boundaries(spark):
    def get_next_month(month):
        return times.format_month_number(times.month_number(month) + 1)

    months = ["2020-09", "2020-12", "0099-01", None]
    assert evaluate(spark, get_next_month, STRING, months) == [
        "2020-10",
        "2021-01",
        "0099-02",
        None,
    ]


@pytest.mark.parametrize(
    "start",
    [
        datetime(2021, 3, 14, 1, 45),
        datetime(2021, 11, 7, 1, 45),
        datetime(1969, 12, 31, 23, 15),
        datetime(1582, 10, 10, 5, 45),
    ],
)
def test_timestamp_ntz_arithmetic_ignores_session_time_zone(spark, start):
    end = start + timedelta(minutes=30, microseconds=1)
    interval_df = create_df(
        spark, [(start, end)], schema_of(start=TIMESTAMP_NTZ, end=TIMESTAMP_NTZ)
    )
    slots = [times.time_slot(name, timedelta(minutes=10)) for name in ("start", "end")]
    result_df = interval_df.select(
        times.seconds_between("start", "end"),
        times.hour_start("end"),
        slots[1] - slots[0],
    )
    assert collect_rows(result_df) == [
        (1800.000001, end.replace(minute=0, microsecond=0), 3)
    ]


def test_drop_incomplete_rows_matches_dropna(spark):
    rows = [(a, b) for a in (1.0, math.nan, math.inf, None) for b in ("x", "NaN", None)]
    df = create_df(spark, rows, schema_of(amount=DOUBLE, text=STRING))
    for columns in (None, ["AMOUNT"], ["text"]):
        assert_rows_equal(
            cleaning.drop_incomplete_rows(df, columns),
            collect_rows(df.dropna(subset=columns)),
        )


def test_filter_condition_can_reference_unselected_columns(spark):
    rows = [
        make_trip(1, tips=2.0),
        make_trip(2, tips=math.nan),
        make_trip(3),
        make_trip(4, fare=1.0, tips=3.0),
    ]
    result_df = cleaning.select_complete(
        create_df(spark, rows),
        ["tips", "pulocationid"],
        "base_passenger_fare BETWEEN 5 AND 20",
    )
    assert collect_rows(result_df) == [(2.0, 1)]


def test_duplicate_lookup_keys_fan_out_pickup_and_dropoff_joins(spark):
    zones_df = create_df(
        spark, make_zone_rows((1, "N", "a", "x"), (1, "N", "b", "x")), ZONES_SCHEMA
    )
    trips_df = create_df(spark, [make_trip(1, 1), make_trip(9, 1)])
    labelled_df = lookup.add_labels(trips_df, zones_df, lookup.PICKUP, lookup.DROPOFF)
    expected = [
        (pickup, dropoff) for pickup in ("a", "b", None) for dropoff in ("a", "b")
    ]
    assert_rows_equal(labelled_df.select("pickup_zone", "dropoff_zone"), expected)


@pytest.mark.parametrize("bands", [1, quantiles.FINE_BANDS])
def test_order_statistics_match_sorted_values_across_double_range(spark, bands):
    rng = random.Random(2)
    edge_values = [
        0.0,
        5e-324,
        1.0,
        math.nextafter(1.0, 0),
        math.nextafter(1.0, 2),
        2.0,
        1.7e308,
    ]
    groups = {
        key: sorted(
            rng.choice([*edge_values, rng.random()]) for _ in range(rng.randint(1, 40))
        )
        for key in [None, *range(60)]
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    histogram_df = count_trips(
        create_df(spark, rows, schema_of(key=LONG, value=DOUBLE)), ["key", "value"]
    )
    percentiles = (1, 25, 50, 90, 100)
    positions = {
        f"p{percent}": quantiles.nearest_rank(percent) for percent in percentiles
    }

    result_df = quantiles.order_statistics(
        histogram_df, ["key"], "value", positions, None, bands
    )

    assert set(collect_rows(result_df)) == {
        (
            key,
            len(values),
            *(values[(len(values) * percent - 1) // 100] for percent in percentiles),
        )
        for key, values in groups.items()
    }
