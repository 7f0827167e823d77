"""Compare money and time expressions with Python's exact decimals and naive datetimes."""

import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from farelake.functions import money, wallclock
from farelake.functions.trips import tip_pct
from farelake.schemas import BIGINT, DOUBLE, TIMESTAMP, schema_of
from tests import rows
from tests.comparison import assert_rows, values


def round_to_cents(amount):
    return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_sums_and_means_match_decimal_rounding(spark):
    rng = random.Random(5)
    groups = [
        [
            Decimal(rng.randrange(-2000, 50000)) / 100
            for _ in range(rng.choice([2, 4, 6]))
        ]
        for _ in range(3000)
    ]
    amounts = [
        {"key": key, "amount": float(amount)}
        for key, group in enumerate(groups)
        for amount in group
    ]
    actual_df = (
        rows.create_df(spark, schema_of(key=BIGINT, amount=DOUBLE), amounts)
        .groupBy("key")
        .agg(money.rounded_sum("amount"), money.rounded_mean("amount"))
    )
    expected = [
        (key, float(sum(g)), round_to_cents(sum(g) / len(g)))
        for key, g in enumerate(groups)
    ]
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_tip_pct_matches_decimal_rounding(spark):
    fare_tip_cents = [
        (fare, tip)
        for fare in (320, 800, 1600, 4480, 12345)
        for tip in range(-200, 1500)
    ]
    trips = [
        {"fare_amount": fare / 100, "tip_amount": tip / 100}
        for fare, tip in fare_tip_cents
    ]
    trips_df = rows.create_df(
        spark, schema_of(fare_amount=DOUBLE, tip_amount=DOUBLE), trips
    )
    expected = [
        round_to_cents(Decimal(100 * tip) / fare) for fare, tip in fare_tip_cents
    ]
    assert values(trips_df.select(tip_pct().alias("rate")), "rate") == expected


def test_epoch_conversions_ignore_dst_transitions(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500000),
        datetime(2025, 11, 2, 1, 30),
        datetime(2026, 3, 8, 2, 30, 0, 1),
    ]
    actual_df = rows.create_df(
        spark, schema_of(at=TIMESTAMP), [{"at": ts} for ts in timestamps]
    ).select(
        wallclock.epoch_micros("at"),
        wallclock.from_epoch_seconds(wallclock.epoch_seconds("at")),
        wallclock.window_start("at", wallclock.SECONDS_PER_HOUR),
        wallclock.format_period("at"),
    )
    expected = [
        (
            (ts - wallclock.EPOCH) // timedelta(microseconds=1),
            ts.replace(microsecond=0),
            ts.replace(minute=0, second=0, microsecond=0),
            f"{ts:%Y-%m}",
        )
        for ts in timestamps
    ]
    assert_rows(actual_df, expected)


def test_wall_time_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError):
        wallclock.wall_time(datetime.fromisoformat("2026-02-01T00:00+01:00"))
