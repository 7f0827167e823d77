"""Test trip cleaning with hand-computed boundary cases for each rule."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from farelake.operators import audits
from farelake.operators.cleaning import (
    ValidationLimits,
    clean,
    deduplicate,
    aggregate_duplicates,
    normalize,
)
from farelake.schemas import SILVER_TRIPS_SCHEMA
from tests import rows
from tests.comparison import assert_rows, values
from tests.rows import add_seconds, raw_trip

# Pairs of (overrides to a valid trip, expected rule violations).
EDGE_CASES = [
    *(({"fare_amount": fare}, "") for fare in (3.0, 500.0)),
    *(({"fare_amount": fare}, "fare") for fare in (2.99, 500.01, None, math.nan)),
    *(({"trip_distance": miles}, "") for miles in (0.1, 200.0)),
    *(({"trip_distance": miles}, "distance") for miles in (0.09, 200.01, None)),
    ({"pulocationid": 1, "dolocationid": 263}, ""),
    ({"pulocationid": 0}, "location"),
    ({"dolocationid": 264}, "location"),
    ({"dolocationid": None}, "missing_field,location"),
    ({"passenger_count": 8.9}, ""),
    *(
        ({"passenger_count": count}, "passengers")
        for count in (0.9, 9, None, math.nan, 1e12)
    ),
    *(({"seconds": seconds}, "") for seconds in (60, 14400, 14400.9)),
    *(({"seconds": seconds}, "duration") for seconds in (59.9, 14401, -600)),
    ({"pickup": add_seconds(0.9), "seconds": 59.2}, ""),
    ({"pickup": datetime(2026, 3, 8, 2, 30), "seconds": 3600}, ""),
    ({"pickup": datetime(2026, 2, 28, 23, 55)}, ""),
    *(({"month": month}, "period") for month in ("01", "03", "2")),
    ({"year": "2025"}, "period"),
    ({"dropoff_datetime": None}, "missing_field,duration"),
    (
        {"pickup_datetime": None, "fare_amount": 0.0},
        "missing_field,fare,period,duration",
    ),
]


def clean_feeds(spark, limits=ValidationLimits(), **feeds):
    return clean(normalize(rows.feeds(spark, **feeds)), rows.zones(spark), limits)


def test_converts_valid_record_to_silver_trip(spark):
    expected = [rows.silver_trip()[name] for name in SILVER_TRIPS_SCHEMA.names]
    assert_rows(clean_feeds(spark, yellow=[raw_trip()]), [expected])


def test_validation_rules_at_boundary_values(spark):
    raw_trips = [
        raw_trip(vendorid=i, **overrides) for i, (overrides, _) in enumerate(EDGE_CASES)
    ]
    rejected_df = audits.rejected_rows(
        rows.feeds(spark, yellow=raw_trips)["yellow"], "yellow"
    )
    violations = dict(rejected_df.select("vendorid", "broken_rules").collect())
    assert [
        (case[0], violations.get(i, "")) for i, case in enumerate(EDGE_CASES)
    ] == EDGE_CASES


def test_passenger_count_is_required_only_for_yellow_feed(spark):
    raw_trips = [raw_trip(passenger_count=None)]
    assert values(
        clean_feeds(spark, yellow=raw_trips, green=raw_trips), "taxi_type"
    ) == ["green"]


def test_validation_limits_are_configurable(spark):
    trips_df = clean_feeds(
        spark, ValidationLimits(fare=(1, 2)), yellow=[raw_trip(fare_amount=1.5)]
    )
    assert values(trips_df, "fare_amount") == [1.5]


@pytest.mark.parametrize(
    ("fares", "kept"),
    [
        ([11.0, 10.0, 10.0], [10.0]),
        ([math.nan, None, 10.0], [10.0]),
        ([10.0, -10.0], []),
    ],
)
def test_deduplication_selects_lowest_fare_before_validation(spark, fares, kept):
    duplicates = [raw_trip(fare_amount=fare) for fare in fares]
    assert values(clean_feeds(spark, yellow=duplicates), "fare_amount") == kept


def test_trips_differing_by_feed_or_microsecond_are_not_duplicates(spark):
    yellow = [raw_trip(), raw_trip(seconds=900.000001)]
    assert clean_feeds(spark, yellow=yellow, green=[raw_trip()]).count() == 3


def test_aggregate_duplicates_matches_deduplicate(spark):
    amounts = [None, math.nan, math.inf, 1.0]
    duplicates = [
        raw_trip(add_seconds(group), fare_amount=fare, tip_amount=tip)
        for group in range(1, 5)
        for fare in amounts[:group]
        for tip in amounts[: 5 - group]
    ]
    raw_df = normalize(rows.feeds(spark, yellow=duplicates))
    assert_rows(
        aggregate_duplicates(raw_df).select(raw_df.columns),
        deduplicate(raw_df).collect(),
    )


def test_rush_hour_flag_applies_on_sundays(spark):
    sunday_trips = [raw_trip(datetime(2026, 2, 8, hour, 59)) for hour in range(24)]
    trips_df = clean_feeds(spark, yellow=sunday_trips).filter(
        "is_rush_hour AND is_weekend"
    )
    expected = [(1, hour) for hour in (7, 8, 9, 17, 18, 19)]
    assert_rows(trips_df.select("pickup_day_of_week", "pickup_hour"), expected)


def test_tip_pct_rounds_half_away_from_zero(spark):
    tips = [1.15, -1.15, None]
    raw_trips = [
        raw_trip(add_seconds(i), fare_amount=8.0, tip_amount=tip)
        for i, tip in enumerate(tips)
    ]
    assert_rows(
        clean_feeds(spark, yellow=raw_trips).select("tip_pct"),
        [(14.38,), (-14.38,), (None,)],
    )


def test_unmatched_location_keeps_trip_with_null_zone(spark):
    trips_df = clean_feeds(spark, yellow=[raw_trip(pulocationid=13)])
    assert_rows(trips_df.select("pickup_zone", "dropoff_zone"), [(None, "Airfield")])


def test_normalize_handles_uppercase_names_and_string_columns(spark):
    typed_df = rows.feeds(spark, green=[raw_trip(payment_type=2.0)])["green"]
    string_df = typed_df.select(
        [F.col(name).cast("string").alias(name.upper()) for name in typed_df.columns]
    )
    assert (
        normalize({"green": string_df}).dtypes == normalize({"green": typed_df}).dtypes
    )
    assert_rows(
        normalize({"green": string_df}), normalize({"green": typed_df}).collect()
    )
