"""Synthetic source tables with a high proportion of edge cases.

Values are sampled from short lists to produce frequent ties and duplicates. The trip and metric
tables are skewed: about a third of their rows are copies of one row. Timestamps cluster around
month boundaries, window boundaries and a daylight-saving gap.
"""

import math
import random
from datetime import datetime, timedelta

from tests.rows import raw_trip, alarm_rule, sample, silver_trip

ZONES = [
    (1, "North", "Docks", "core"),
    (2, "North", "Docks", "core"),
    (3, "North", 'The "Yards", east ', "outer"),
    (4, "Île", "", None),
    (5, "Île", None, "airport"),
    (6, None, "two\nlines", "outer"),
    (7, "south", "back\\slash", "outer"),
    (263, "South", "Café", "outer"),
    (264, "Unknown", "N/A", None),
]
LOCATIONS = [1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 263]
PICKUP_OFFSETS_SECONDS = [
    0,
    0.5,
    1,
    299,
    300,
    300.001,
    600,
    900,
    1800,
    3599,
    3600,
    3601,
    4500,
]
DURATIONS_SECONDS = [60, 59.5, 300, 300, 600, 900, 901, 3600, 14400]
FARES = [3.0, 10.0, 10.0, 10.01, 10.02, 12.5, 16.0, 20.0, 99.99, 100.0, 500.0]

# Null, invalid and boundary values to inject into raw rows, by column.
DIRTY_VALUES = {
    "vendorid": [None, 2],
    "pickup_datetime": [None, datetime(2009, 1, 1), datetime(2030, 6, 1)],
    "dropoff_datetime": [None, datetime(2009, 1, 1)],
    "pulocationid": [None, 0, 264, 1 << 40],
    "dolocationid": [None, 0, 265, -1],
    "passenger_count": [None, 0, 8, 9, 1 << 40],
    "payment_type": [None, 0, 2, 2, 7],
    "trip_distance": [None, 0.0, 0.09, 0.1, 200.0, 200.01, math.nan],
    "fare_amount": [None, 0.0, -10.0, -10.0, 2.99, 500.01, math.nan, math.inf],
    "tip_amount": [None, 0.0, -1.0, 0.01],
    "total_amount": [None, 12.01, math.nan],
    "extra": [0.5, -0.5],
    "month": ["02", "03", "04"],
}


def _add_duplicates(rng, rows, hot_row):
    rows = rows + rng.sample(rows, len(rows) // 10) + [hot_row] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_trip_history(rng):
    base_times = [
        datetime(2025, 11, 2, 1) + timedelta(weeks=week) for week in range(14)
    ]
    base_times += [
        datetime(2025, 12, 31, 23),
        datetime(2026, 1, 5, 9),
        datetime(2026, 1, 31, 23),
    ] * 3
    zone_names = {zone[0]: zone[1:3] for zone in ZONES} | {3: ("North", "Old Yards")}
    rows = []
    for _ in range(900):
        pickup = rng.choice(base_times) + timedelta(
            seconds=rng.choice(PICKUP_OFFSETS_SECONDS)
        )
        origin = rng.choice(LOCATIONS)
        destination = rng.choice([*LOCATIONS, 9, 264])
        fare = rng.choice([*FARES, *[10.0] * 60, 2.5, 0.0, -5.0])
        tip = rng.choice([None, 0.0, 0.0, 2.0, 2.01, 7.5, -1.0])
        row = silver_trip(
            pickup,
            rng.choice([*DURATIONS_SECONDS, 0, -60, 90000]),
            taxi_type=rng.choice(["yellow", "yellow", "yellow", "green", "fhv"]),
            pulocationid=origin,
            dolocationid=destination,
            trip_distance=rng.choice([0.0, 0.1, 1.01, 1.02, 3.0, 12.25]),
            passenger_count=rng.choice([None, 1, 2]),
            payment_type=rng.choice([None, 0, 1, 1, 1, 2, 2, 3, 7]),
            fare_amount=fare,
            tip_amount=tip,
            total_amount=None if tip is None else round(fare + tip, 2),
            tip_pct=(
                None if tip is None else round(100 * tip / fare, 2) if fare > 0 else 0.0
            ),
        )
        row["pickup_borough"], row["pickup_zone"] = zone_names.get(origin, (None, None))
        row["dropoff_borough"], row["dropoff_zone"] = zone_names.get(
            destination, (None, None)
        )
        rows.append(row)
    return _add_duplicates(
        rng, rows, silver_trip(base_times[-1], pulocationid=1, dolocationid=2)
    )


def _generate_raw_trips(rng, count, history):
    base_times = [
        datetime(2026, 2, 1, 1),
        datetime(2026, 2, 28, 23),
        datetime(2026, 3, 8, 1, 30),
    ]
    rows = []
    for _ in range(count):
        row = raw_trip(
            rng.choice(base_times)
            + timedelta(seconds=rng.choice(PICKUP_OFFSETS_SECONDS)),
            rng.choice([*DURATIONS_SECONDS, 59, 14401]),
            pulocationid=rng.choice(LOCATIONS),
            dolocationid=rng.choice(LOCATIONS),
            fare_amount=rng.choice(FARES),
        )
        if rng.random() < 0.15:
            existing_trip = rng.choice(history)
            row |= {
                name: existing_trip[name]
                for name in row
                if name.endswith(("datetime", "locationid"))
            }
        for _ in range(rng.choice([1, 1, 2, 3])):
            dirty_columns = rng.sample(list(DIRTY_VALUES), rng.choice([0, 1, 1, 2]))
            rows.append(
                row | {name: rng.choice(DIRTY_VALUES[name]) for name in dirty_columns}
            )
        if rng.random() < 0.05:
            rows.append(row | {"fare_amount": -row["fare_amount"]})
    return _add_duplicates(rng, rows, raw_trip(pulocationid=1, dolocationid=2))


def _generate_metric_samples(rng):
    metrics = [
        "ingest_errors",
        "ingest_invocations",
        "etl_failed_tasks",
        "etl_elapsed_ms",
    ]
    base_offsets = [-3 * 86400 - 300, 0, 5400, 20000, 11 * 86400 - 600]
    rows = [
        sample(
            rng.choice(base_offsets) + rng.choice(PICKUP_OFFSETS_SECONDS),
            rng.choice([None, 0.0, 0.0, 0.5, 1.0, 3.0, 2700000.0]),
            rng.choice([*metrics, "query_bytes_scanned"]),
            delay=rng.choice([-2, 5, 3600, 3600.001, 90000]),
            resource_name=rng.choice(["site", "Site", "site ", ""]),
            run_id=rng.choice([None, "a", "b"]),
        )
        for _ in range(500)
    ]
    rows.append(
        sample(0, None, "etl_elapsed_ms", resource_name="never reports a value")
    )
    return _add_duplicates(rng, rows, sample(0, 1.0))


def _generate_alarm_rules():
    elapsed_overrides = {"metric_name": "etl_elapsed_ms", "missing_breaches": True}
    return [
        alarm_rule(),
        alarm_rule(
            rule_name="low/mean", statistic="mean", comparison="<", period_seconds=3600
        ),
        alarm_rule(
            rule_name="uneven",
            statistic="max",
            period_seconds=7001,
            threshold=3.0,
            **elapsed_overrides,
        ),
        alarm_rule(
            rule_name="daily", comparison="<", period_seconds=86400, **elapsed_overrides
        ),
        alarm_rule(rule_name="unreported", metric_name="other", missing_breaches=True),
        alarm_rule(rule_name="no such statistic", statistic="median"),
        alarm_rule(rule_name="no such comparison", comparison="="),
        alarm_rule(rule_name="no length", period_seconds=0),
    ]


def _generate_bronze_objects(rng):
    partition_paths = "year=2026/month=02 year=2026/month=2 Year=2026/month=03 year=2025/month=08".split()
    files = [
        "source=yellow/data.parquet",
        "source=fhv/data.parquet",
        "source=fhv/data.parquet.bak",
    ]
    ages = [timedelta(hours=hours) for hours in (-1, 26, 26.001, 90 * 24, 91 * 24)]
    return [
        {
            "bucket_name": rng.choice(["main", "Main", "annex", "spare", "cold"]),
            "object_key": f"{rng.choice(partition_paths)}/{rng.choice([*files, ''])}",
            "version_id": f"{rng.choice('aZé')}{i}",
            "size_bytes": rng.choice([0, 1, 1000]),
            "last_modified": datetime(2026, 5, 1, 6) - rng.choice(ages),
            "storage_class": rng.choice(["standard", "archive"]),
        }
        for i in range(120)
    ]


def generate_source_tables(seed):
    """Generate rows for every source table, keyed by table name."""
    rng = random.Random(seed)
    history = _generate_trip_history(rng)
    licences = ["B01", " b01 ", "b02", "é1", "\tB01", "", " ", None]
    fhv_rows = [
        row
        | {
            "dispatching_base_num": rng.choice(licences),
            "sr_flag": rng.choice([None, 1]),
        }
        for row in _generate_raw_trips(rng, 100, history)
    ]
    zone_columns = ("locationid", "borough", "zone", "service_zone")
    return {
        "trip_history": history,
        "yellow_tripdata": _generate_raw_trips(rng, 500, history),
        "green_tripdata": _generate_raw_trips(rng, 200, history),
        "fhv_tripdata": fhv_rows,
        "zone_lookup": [dict(zip(zone_columns, zone)) for zone in ZONES],
        "metric_samples": _generate_metric_samples(rng),
        "alarm_rules": _generate_alarm_rules(),
        "bronze_objects": _generate_bronze_objects(rng),
        "trip_provisional": [
            row | {"month": "01", "pickup_hour": 24} for row in history[:200]
        ],
    }
