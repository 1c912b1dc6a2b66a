"""Test query edge cases against hand-computed expected rows.

A query and its SQL definition could share a bug, so these expectations are independent of both.
"""

from datetime import date, datetime, timedelta
from math import inf, nan

import pytest

from ridetally.catalog import named_queries
from tests.support import assert_rows_equal, make_trip, write_tables, make_zone_rows

QUERIES = named_queries()
JAN = "2021-01"
FEB = "2021-02"
MAR = "2021-03"
APR = "2021-04"
MONDAY = datetime(2021, 1, 4)
# IDs 1 and 5 have the same labels; ID 9 is missing from the lookup.
ZONE_LOOKUP = make_zone_rows(
    *((i, "N", name, "x") for i, name in enumerate("abcda", 1)), (6, "S", "f", "x")
)


def at(days=0, **offset) -> datetime:
    return MONDAY + timedelta(days, **offset)


def ride(start, end=None, **columns) -> dict:
    return make_trip(pickup_datetime=start, dropoff_datetime=end, **columns)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, trips=(), zones=ZONE_LOOKUP, **tables):
        return QUERIES[name](
            spark, write_tables(tmp_path / name, trips=trips, zones=zones, **tables)
        )

    return run_query


def test_tied_locations_share_rank_and_cumulative_share(run):
    assert_rows_equal(
        run("location_totals", [make_trip(i) for i in (1, 1, 5, 5, 2, 9)]),
        [
            (1, "N", "a", 2, 20.0, 1, 0.4, 0.8),
            (5, "N", "a", 2, 20.0, 1, 0.4, 0.8),
            (2, "N", "b", 1, 10.0, 3, 0.2, 1.0),
            (9, None, None, 1, 10.0, 1, 1.0, 1.0),
        ],
    )


def test_top_destinations_group_by_name_and_keep_ties_at_cutoff(run):
    trips = [make_trip(6, i) for i in (1, 1, 2, 2, 3, 3, 4, 9, 9)] + [
        make_trip(6, 5, fare=40.0)
    ]
    ranked = [("N", "a", 3, 20.0, 1), ("N", "b", 2, 10.0, 2), ("N", "c", 2, 10.0, 2)]
    assert_rows_equal(
        run("top_dropoff_zones", trips), [*ranked, (None, None, 2, 10.0, 1)]
    )
    from_south = [("S", "f", *row) for row in (*ranked, (None, None, 2, 10.0, 2))]
    assert_rows_equal(run("top_destinations", trips), from_south)


def test_return_flows_use_null_safe_matching(run):
    assert_rows_equal(
        run(
            "borough_flow_matrix",
            [make_trip(1, 9)] * 2 + [make_trip(9, 2), make_trip(1, 6), make_trip(1, 2)],
        ),
        [
            ("N", None, 2, 10.0, 0.5, 1),
            (None, "N", 1, 10.0, 1.0, 2),
            ("N", "S", 1, 10.0, 0.25, 0),
            ("N", "N", 1, 10.0, 0.25, 1),
        ],
    )


def test_net_flow_excludes_only_endpoint_with_null_timestamp(run):
    trips = [
        ride(at(minutes=-1), at()),
        ride(None, at(minutes=59)),
        ride(at(3), pickup=2),
    ]
    assert_rows_equal(
        run("location_net_flow", trips), [(1, 23, 1, 0, -1), (2, 0, 1, 2, 1)]
    )


def test_monthly_trend_ratio_is_null_after_missing_month(run):
    months = [JAN, FEB, FEB, APR, "2022-02"]
    assert_rows_equal(
        run("monthly_borough_trend", [make_trip(month=month) for month in months]),
        [
            (JAN, "N", 1, 10.0, None, None, 1),
            (FEB, "N", 2, 10.0, 2.0, None, 3),
            (APR, "N", 1, 10.0, None, None, 4),
            ("2022-02", "N", 1, 10.0, None, 0.5, 5),
        ],
    )


def test_previous_rank_ignores_cutoff_and_is_null_after_missing_month(run):
    trips = [make_trip(i) for i in (1, 1, 2, 2, 3, 3, 4)] + [
        make_trip(4, month=FEB),
        make_trip(4, month=APR),
    ]
    later_rows = [(FEB, "N", "d", 1, 1, 4), (APR, "N", "d", 1, 1, None)]
    assert_rows_equal(
        run("monthly_top_zones", trips),
        [(JAN, "N", z, 2, 1, None) for z in "abc"] + later_rows,
    )


def test_weeks_start_on_monday_and_dst_gap_hours_are_preserved(run):
    trips = [ride(at())] * 3 + [ride(datetime(2021, 3, 14, 2, 30)), ride(None)]
    expected = [("N", 1, 0, 3, 10.0, 0.75), ("N", 7, 2, 1, 10.0, 0.25)]
    assert_rows_equal(run("demand_by_weekday_hour", trips), expected)


def test_rolling_window_spans_seven_calendar_days(run):
    assert_rows_equal(
        run(
            "daily_location_demand",
            [ride(at(0)), ride(at(6), fare=20.0), ride(at(7), fare=40.0)],
        ),
        [
            (1, date(2021, 1, 4), 1, 1 / 7, 10.0),
            (1, date(2021, 1, 10), 1, 2 / 7, 15.0),
            (1, date(2021, 1, 11), 1, 2 / 7, 30.0),
        ],
    )


def test_back_to_back_trips_are_not_concurrent(run):
    intervals = [(-30, -20), (-20, 10), (5, 6), (6, 7), (8, 8)]
    trips = [ride(at(minutes=start), at(minutes=end)) for start, end in intervals]
    assert_rows_equal(
        run("peak_concurrent_trips", trips),
        [
            ("N", date(2021, 1, 3), 2, 1, at(minutes=-30)),
            ("N", date(2021, 1, 4), 2, 2, at(minutes=5)),
        ],
    )


def test_rollup_levels_distinguish_null_labels_from_totals(run):
    assert_rows_equal(
        run(
            "fare_totals_by_level",
            [make_trip(1), make_trip(5), make_trip(9, fare=40.0)],
        ),
        [
            ("zone", "N", "a", 2, 20.0, 10.0),
            ("zone", None, None, 1, 40.0, 40.0),
            ("borough", "N", None, 2, 20.0, 10.0),
            ("borough", None, None, 1, 40.0, 40.0),
            ("city", None, None, 3, 60.0, 20.0),
        ],
    )


def test_percentiles_use_linear_interpolation(run):
    trips = [make_trip(fare=fare) for fare in (10.0, 20.0, 120.0, inf)]
    expected = ("N", 3, 10.0, 15.0, 20.0, 70.0, 110.0, 118.0, 120.0)
    assert_rows_equal(run("fare_percentiles", trips), [expected])


def test_distance_bands_include_their_lower_bound(run):
    miles_and_fares = [
        (1.0, 4.0),
        (1.5, 6.0),
        (1.5, 8.0),
        (20.0, 50.0),
        (0.0, 7.0),
        (inf, 7.0),
    ]
    assert_rows_equal(
        run(
            "fares_by_distance_band",
            [make_trip(fare=fare, trip_miles=miles) for miles, fare in miles_and_fares],
        ),
        [
            ("N", "1-2", 3, 6.0, 2.0, 4.5),
            ("N", "20+", 1, 50.0, None, 2.5),
            ("N", "unknown", 2, 7.0, 0.0, None),
        ],
    )


def test_fare_index_excludes_routes_without_baseline(run):
    trips = [
        make_trip(),
        make_trip(fare=30.0, month="2021-12"),
        make_trip(fare=25.0, month="2022-01"),
    ]
    trips += [make_trip(2, 1, month=month) for month in ("2022-01", "2022-02")]
    assert_rows_equal(
        run("route_fare_index", trips),
        [
            (JAN, 1, 1, 50.0),
            ("2021-12", 1, 1, 150.0),
            ("2022-01", 2, 1, 125.0),
            ("2022-02", 1, 0, None),
        ],
    )


def test_travel_times_use_lower_median_and_morning_starts_at_six(run):
    trips = [
        ride(at(hours=6), trip_time=seconds, trip_miles=1.0)
        for seconds in (100, 260, 0)
    ]
    trips.append(ride(at(hours=6, microseconds=-1), trip_time=60, trip_miles=1.0))
    expected = [(1, 2, "morning", 2, 100, 260, 20.0), (1, 2, "night", 1, 60, 60, 60.0)]
    assert_rows_equal(run("route_travel_times", trips), expected)


def test_ten_minute_wait_threshold_is_inclusive(run):
    waits = [(600, " y "), (600.5, "Y"), (0, "yes"), (-0.5, None)]
    trips = [
        ride(at(seconds=s), request_datetime=at(), wav_request_flag=flag)
        for s, flag in waits
    ]
    expected = [("N", True, 2, 600.25, 600.5, 0.5), ("N", False, 1, 0.0, 0.0, 1.0)]
    assert_rows_equal(run("pickup_wait_times", trips), expected)


def test_distinct_base_count_ignores_case_and_padding(run):
    trips = [
        make_trip(hvfhs_license_num="A", dispatching_base_num=b)
        for b in ("b1", " B1 ", "  ")
    ]
    expected = [(JAN, "N", "A", 3, 0.75, 0.3, 1), (JAN, "N", None, 1, 0.25, 0.7, 0)]
    assert_rows_equal(
        run("operator_market_share", [*trips, make_trip(fare=70.0)]), expected
    )


def test_revenue_treats_non_finite_amounts_as_zero_and_keeps_negatives(run):
    trips = [
        make_trip(tips=2.0, tolls=nan, sales_tax=1.0, driver_pay=15.0),
        make_trip(tips=inf, tolls=-4.0),
    ]
    expected = (JAN, None, 2, 20.0, 2.0, 15.0, -3.0, 19.0, 0.75, 1)
    assert_rows_equal(run("revenue_and_driver_pay", trips), [expected])


def test_unrequested_shared_matches_are_counted_separately(run):
    flags = [("Y", " y", JAN), ("y", "N", JAN), (None, "Y", FEB)]
    trips = [
        make_trip(month=m, shared_request_flag=requested, shared_match_flag=matched)
        for requested, matched, m in flags
    ]
    expected = [(JAN, None, 2, 2, 1, 0, 0.5), (FEB, None, 1, 0, 0, 1, None)]
    assert_rows_equal(run("shared_ride_rates", trips), expected)


def test_pooling_gap_is_inclusive_and_duplicates_are_not_paired(run):
    trips = [
        ride(at(seconds=seconds))
        for seconds in (-200, 100, 400, 700.000001, 5000, 5001)
    ]
    trips += [ride(at(), pickup=3, month=month) for month in (JAN, FEB)] + [ride(None)]
    assert_rows_equal(
        run("ride_pooling_potential", trips), [(1, 2, 6, 5, 2), (3, 2, 1, 0, 0)]
    )


def test_strict_cleaning_can_keep_different_lookup_row(run):
    lookup_rows = [
        (1, None, "a", "x"),
        (1, "N", "a", "N/A"),
        (1, "N", "a", "x"),
        (1, "N", "a ", "x"),
    ]
    assert_rows_equal(
        run("clean_zone_lookup", zones=make_zone_rows(*lookup_rows)),
        [
            (2, 1, "incomplete", "incomplete"),
            (3, 1, "kept", "incomplete"),
            (4, 1, "repeat", "kept"),
            (5, 1, "conflict", "conflict"),
        ],
    )


def test_lookup_audit_reports_first_issue_per_id_without_join_fanout(run):
    lookup_rows = [
        (1, "N", "a"),
        (1, "N", "A"),
        (2, "N", "b"),
        (2, None, "z"),
        (3, "N", None),
        (4, "N", "d"),
    ]
    trips = [
        make_trip(1, 2),
        make_trip(1, 1, month=MAR),
        make_trip(3, 9),
        make_trip(4, 4),
        make_trip(8, 8, fare=0.0),
    ]
    assert_rows_equal(
        run("audit_lookup_coverage", trips, make_zone_rows(*lookup_rows)),
        [
            (1, "conflicting", 2, 2, 1, JAN, MAR),
            (2, "repeated", 2, 0, 1, JAN, JAN),
            (3, "incomplete", 1, 1, 0, JAN, JAN),
            (9, "absent", 0, 0, 1, JAN, JAN),
        ],
    )


def test_report_variants_differ_on_duplicate_ids_and_na_tokens(run):
    lookup_rows = [
        (1, "N", "a", "x"),
        (1, "N", "b", "x"),
        (2, "N/A", "c", "x"),
        (6, "S", "f", "x"),
    ]
    trips = [make_trip(1, 1), make_trip(2, 6), make_trip(6, 6), make_trip(9, 1)]
    assert_rows_equal(
        run("compare_report_variants", trips, make_zone_rows(*lookup_rows)),
        [
            ("N", 1, 4, 1, 4, False),
            ("N/A", 1, 1, 0, 0, False),
            ("S", 1, 1, 1, 1, True),
            (None, 1, 2, 0, 0, False),
        ],
    )


def test_duplicates_match_on_all_columns_except_source_file(run):
    trips = [
        make_trip(),
        make_trip(),
        make_trip(month=MAR),
        make_trip(tips=0.0),
        make_trip(fare=nan),
        make_trip(fare=nan),
    ]
    expected = [(None, 1, 2, 10.0, 3, 2, JAN, MAR), (None, 1, 2, nan, 2, 1, JAN, JAN)]
    assert_rows_equal(run("find_duplicate_trips", trips), expected)
    assert_rows_equal(
        run("duplicate_overcount_by_borough", trips), [("N", 4, 40.0, 2, 20.0, 0.5)]
    )


def test_excluded_fare_total_includes_only_valid_fares(run):
    trips = [
        make_trip(),
        make_trip(dropoff=None),
        make_trip(dropoff=None, fare=-1.0),
        make_trip(dropoff=None, fare=nan),
    ]
    expected = [
        ("N", "missing_dropoff", 2, 10.0, 0.5),
        ("N", "missing_fare", 1, 0.0, 0.25),
    ]
    assert_rows_equal(run("excluded_trips_by_borough", trips), expected)


def test_column_profile_distinguishes_null_nan_and_infinity(run):
    profile_df = run(
        "profile_trip_columns",
        [make_trip(tips=t) for t in (None, nan, nan, 0.0, -0.0, inf)],
    )
    assert_rows_equal(
        profile_df.filter("column_name IN ('tips', 'wav_match_flag')"),
        [
            (JAN, "tips", 6, 1, 2, 2, 0.0, inf),
            (JAN, "wav_match_flag", 6, 6, 0, 0, None, None),
        ],
    )


def test_lateness_counts_calendar_months_across_year_boundary(run):
    pickup_times = [datetime(2020, 12, 31, 23, 59), at(), datetime(2021, 2, 1), None]
    lateness = [("2020-12", 1), (JAN, 0), (FEB, -1), (None, None)]
    expected = [(JAN, month, 1, 0.25, months_late) for month, months_late in lateness]
    assert_rows_equal(run("late_trips_by_file", map(ride, pickup_times)), expected)


def test_consistency_checks_pass_at_exact_thresholds(run):
    trips = [
        ride(at(), at(seconds=96), trip_time=36, trip_miles=1.0, request_datetime=at()),
        ride(
            at(),
            at(seconds=95.5),
            trip_time=35,
            trip_miles=1.0,
            request_datetime=at(seconds=1),
        ),
        ride(at(), at(), trip_miles=0.0),
        make_trip(trip_miles=nan, trip_time=5),
    ]
    assert_rows_equal(
        run("check_trip_consistency", trips).drop("source_month"),
        [
            ("dropoff_not_after_pickup", 3, 1),
            ("pickup_before_request", 2, 1),
            ("time_mismatch", 2, 1),
            ("no_distance", 3, 1),
            ("too_fast", 2, 1),
        ],
    )


def test_fares_at_exactly_double_or_half_median_are_not_outliers(run):
    trips = [make_trip(fare=fare) for fare in (4.99, 5.0, 10.0, 11.0, 20.0, 20.01)]
    expected = [
        (JAN, None, 1, 2, 4.99, 6, 10.0, "low"),
        (JAN, None, 1, 2, 20.01, 6, 10.0, "high"),
    ]
    assert_rows_equal(run("fare_outliers", trips), expected)


def test_fare_drift_skips_months_without_valid_trips(run):
    fares = {JAN: (1.0, 2.0), FEB: (0.0,), MAR: (1.0, 2.0, 2.0, 3.0)}
    trips = [
        make_trip(fare=fare, month=month) for month in fares for fare in fares[month]
    ]
    assert_rows_equal(run("fare_drift_by_month", trips), [(MAR, JAN, 4, 2, 0.25)])


def test_unusual_demand_flags_exactly_double_half_and_zero_demand(run):
    counts = {day: 2 for day in range(28) if day % 7 < 5} | {28: 4, 29: 1, 31: 3}
    assert_rows_equal(
        run(
            "unusual_demand_days",
            [ride(at(day)) for day in counts for _ in range(counts[day])],
        ),
        [
            ("N", date(2021, 2, 1), 4, 2.0, "spike"),
            ("N", date(2021, 2, 2), 1, 2.0, "drop"),
            ("N", date(2021, 2, 3), 0, 2.0, "drop"),
        ],
    )


def test_edition_diff_uses_multiset_semantics(run):
    updates = [
        make_trip(edition=3),
        make_trip(fare=11.0, edition=3),
        make_trip(edition=2),
        make_trip(month=FEB, edition=1),
    ]
    assert_rows_equal(
        run("diff_trip_editions", [make_trip()] * 3, trip_updates=updates),
        [(JAN, 1, 3, 1, 2, 1)],
    )


def test_as_of_join_is_inclusive_and_breaks_ties_by_last_recorded_change(run):
    changes = [(2, at(), 1, "W", "won", False), (1, at(), 1, "L", "lost", None)]
    changes += [(3, at(1), 1, "N", "a", True), (4, at(-1), 1, "N", None, False)]
    trips = map(ride, [None, at(microseconds=-1), at(), at(1)])
    assert_rows_equal(
        run("summary_as_of_pickup", trips, zone_changes=changes),
        [("N", "a", 2, 10.0), ("W", "won", 1, 10.0), (None, None, 1, 10.0)],
    )


def test_lookup_parser_ignores_bom_and_counts_blank_lines_in_line_numbers(run):
    body = '\N{BYTE ORDER MARK}"LocationID",Borough,Zone,zone_note\r\n\r\n7,N/A,"a,""b""",\r\n8,N\n'
    assert_rows_equal(
        run(
            "parse_lookup_downloads",
            lookup_downloads=[(1, at(), 200, body), (2, at(), 404, body)],
        ),
        [
            (1, 3, True, 7, "N/A", 'a,"b"', None, True),
            (1, 4, False, None, None, None, None, False),
        ],
    )


def test_preview_sorts_nan_after_numbers_and_nulls_last(run):
    trips = [ride(None), *(ride(at(), fare=fare) for fare in (None, nan, *[inf] * 8))]
    expected = [
        (JAN, n, at(), 1, 2, fare, 11)
        for n, fare in enumerate([*[inf] * 8, nan, None], 1)
    ]
    assert_rows_equal(run("preview_monthly_files", trips), expected)


def test_frequent_route_support_threshold_is_inclusive(run):
    trips = [make_trip(1)] * 2996 + [make_trip(2)] * 3 + [make_trip(3)]
    assert_rows_equal(
        run("approx_frequent_routes", trips), [(1, 2, 2996, 3000), (2, 2, 3, 3000)]
    )


def test_reconciliation_uses_published_count_for_landed_edition(run):
    published_counts = [
        (1, JAN, 1, 1),
        (1, JAN, 1, 1),
        (2, JAN, 2, 9),
        (3, FEB, 2, 2),
        (4, FEB, 2, 2),
    ]
    published_counts += [(5, MAR, 1, 1), (6, MAR, 1, None), (7, APR, 1, 5)]
    trips = [make_trip(month=month) for month in (JAN, FEB, MAR)]
    updates = [make_trip(month=FEB, edition=2)] * 3
    assert_rows_equal(
        run(
            "reconcile_landed_rows",
            trips,
            trip_updates=updates,
            published_counts=published_counts,
        ),
        [
            (JAN, 1, 1, 2, 1, 1, 0, "outdated"),
            (FEB, 2, 3, 2, 4, 1, 2, "short"),
            (MAR, 1, 1, 1, None, 1, 0, "unverified"),
            (APR, None, None, 1, 5, 0, None, "missing"),
        ],
    )
