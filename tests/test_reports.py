"""Tests for marts, reports and data quality checks, using hand-computed expected values."""

import math

import pytest
from pyspark.sql import functions as F

from farelake import Period
from farelake.operators import data_tests, marts, reports
from farelake.operators.staging import stage
from farelake.plans import QUERIES
from farelake.plans.sql import load_statement
from tests import rows
from tests.comparison import assert_rows, select, values
from tests.rows import add_seconds, silver_trip

FEBRUARY = Period("2026", "02")


def stage_trips(spark, trips):
    return stage(rows.history(spark, trips))


def test_staging_requires_positive_fare_and_distance(spark):
    unpaid_trips = [silver_trip(fare_amount=fare) for fare in (0.0, -1.0, math.nan)]
    trips = [
        *unpaid_trips,
        silver_trip(trip_distance=0.0),
        silver_trip(fare_amount=0.01),
    ]
    assert values(stage_trips(spark, trips), "fare_amount") == [0.01]


@pytest.mark.parametrize(
    ("fares", "mean"), [((10.01, 10.02), 10.02), ((1.0, 1.01), 1.01)]
)
def test_mean_fare_rounds_half_up(spark, fares, mean):
    staged_df = stage_trips(
        spark, [silver_trip(fare_amount=fare) for fare in fares * 50]
    )
    assert values(marts.zone_hourly_demand(staged_df.repartition(7)), "avg_fare") == [
        mean
    ]


def test_mean_speed_is_per_trip_and_skips_zero_durations(spark):
    staged_df = stage_trips(
        spark, [silver_trip(seconds=seconds) for seconds in (900, 300, 0)]
    )
    assert values(marts.zone_hourly_demand(staged_df), "avg_speed_mph") == [24.0]


def test_tipped_average_and_tip_index_are_null_without_tips(spark):
    staged_df = stage_trips(
        spark, [silver_trip(tip_amount=tip, tip_pct=tip) for tip in (0.0, None)]
    )
    fares_df = marts.fare_analysis(staged_df).select(
        "avg_tip_pct_when_tipped", "pct_trips_with_tip"
    )
    tips_df = reports.tip_behaviour(marts.payment_trends(staged_df), FEBRUARY)
    assert_rows(fares_df, [(None, 0.0)])
    assert_rows(tips_df.select("tip_index", "pct_of_total_tips"), [(None, None)])


def test_report_uses_unweighted_mean_of_mart_averages(spark):
    trips = [silver_trip(), *[silver_trip(add_seconds(86400), fare_amount=20.0)] * 3]
    report_df = reports.peak_demand_zones(
        marts.zone_hourly_demand(stage_trips(spark, trips)), FEBRUARY
    )
    assert_rows(
        report_df.select("total_trips", "avg_fare", "total_revenue"), [(4, 15.0, 70.0)]
    )


@pytest.mark.parametrize(
    ("fares", "flags"),
    [
        ([10.1] * 6, []),
        ([10.1] * 5 + [math.inf], []),
        ([10.1] * 4 + [20.3], []),
        ([10.1] * 5 + [20.3], [reports.HIGH_FARES]),
        ([10.1] * 5 + [3.3], [reports.LOW_FARES]),
    ],
)
def test_zone_is_flagged_only_strictly_beyond_two_standard_deviations(
    spark, fares, flags
):
    trips = [
        silver_trip(pickup_zone=str(n), fare_amount=fare)
        for n, fare in enumerate(fares)
    ]
    report_df = reports.fare_anomaly_zones(
        marts.fare_analysis(stage_trips(spark, trips)), FEBRUARY
    )
    assert values(report_df, "anomaly_flag") == flags


def test_cashless_tier_lower_bounds_are_exclusive(spark):
    trips = [
        silver_trip(
            pickup_borough=str(card_count), payment_type=1 if i < card_count else 2
        )
        for card_count in (50, 51, 70, 71)
        for i in range(100)
    ]
    report_df = reports.payment_method_shift(
        marts.payment_trends(stage_trips(spark, trips))
    )
    tiers = values(
        report_df.filter("payment_label = 'credit_card'"), "cashless_maturity"
    )
    assert [tier.split()[0] for tier in tiers] == [
        "Mixed",
        "Majority",
        "Majority",
        "Predominantly",
    ]


@pytest.mark.parametrize(
    ("name", "order"),
    [
        ("peak_demand_zones", ["time_segment DESC", "rank"]),
        ("borough_revenue_matrix", ["total_trips DESC"]),
        ("tip_behaviour", ["avg_tip_pct DESC"]),
        ("payment_method_shift", ["pickup_borough", "payment_label", "year", "month"]),
    ],
)
def test_report_has_expected_sort_order(spark, odd_dir, name, order):
    sort_keys = [key.split()[0] for key in order]
    sorted_sql = f"SELECT {', '.join(sort_keys)} FROM ({load_statement(name)}) ORDER BY {', '.join(order)}"
    actual = [
        tuple(row[key] for key in sort_keys)
        for row in QUERIES[name](spark, odd_dir).collect()
    ]
    assert actual == select(odd_dir, sorted_sql)


def test_all_27_data_tests_pass_on_valid_rows_and_fail_on_invalid_rows(spark):
    staged_df = stage_trips(spark, [silver_trip()])
    suites = [(staged_df, data_tests.STAGING_TESTS)]
    suites += [
        (marts.MARTS[name](staged_df), tests)
        for name, tests in data_tests.MART_TESTS.items()
    ]
    assert sum(len(tests) for _, tests in suites) == 27

    for df, tests in suites:
        valid_row = df.first().asDict()
        invalid_values = {
            name: "?" if isinstance(value, str) else -1
            for name, value in valid_row.items()
        }
        invalid_rows = [
            valid_row
            | {
                test.column: (
                    None if test.kind == "not_null" else invalid_values[test.column]
                )
            }
            for test in tests
        ]
        results_df = data_tests.count_violations(
            rows.create_df(spark, df.schema, invalid_rows), tests
        )
        assert all(values(data_tests.count_violations(df, tests), "passed"))
        assert results_df.filter(F.col("passed")).collect() == []
