"""Small test cases with hand-computed results, mostly covering window and threshold boundaries."""

from datetime import date, datetime

from farelake import Period
from farelake.operators import (
    audits,
    data_tests,
    demand,
    fares,
    flows,
    freshness,
    marts,
    monitoring,
    reconciliation,
    timing,
    usage,
)
from farelake.operators.cleaning import clean, normalize
from farelake.operators.staging import stage
from farelake.schemas import (
    ALARM_RULES_SCHEMA,
    BRONZE_OBJECTS_SCHEMA,
    METRIC_SAMPLES_SCHEMA,
)
from tests import rows
from tests.comparison import assert_rows
from tests.rows import (
    PICKUP_TIME,
    SAMPLE_TIME,
    add_seconds,
    raw_trip,
    alarm_rule,
    sample,
    silver_trip,
)

SECONDS_PER_DAY = 86400
FEBRUARY = ("2026", "02")
YELLOW_FILE = "year=2026/month=02/source=yellow/data.parquet"


def get_sample_time(seconds):
    return add_seconds(seconds, SAMPLE_TIME)


def create_samples_df(spark, *records):
    return rows.create_df(spark, METRIC_SAMPLES_SCHEMA, records)


def trips(spark, *records):
    return rows.history(spark, records)


def create_bronze_objects_df(spark):
    versions = [
        (YELLOW_FILE, "a", 100, datetime(2026, 1, 1), "standard"),
        (YELLOW_FILE, "b", 20, datetime(2026, 4, 1), "standard"),
        (YELLOW_FILE, "c", 3, datetime(2026, 4, 1), "standard"),
        (
            "year=2026/month=2/source=green/data.parquet",
            "a",
            5000,
            datetime(2025, 1, 1),
            "archive",
        ),
    ]
    objects = [
        dict(zip(BRONZE_OBJECTS_SCHEMA.names, ("main", *version)))
        for version in versions
    ]
    return rows.create_df(spark, BRONZE_OBJECTS_SCHEMA, objects)


def test_sample_on_window_boundary_belongs_to_next_window(spark):
    samples_df = create_samples_df(
        spark, sample(299.999, 1.0), sample(300, 5.0), sample(301, None)
    )
    result_df = monitoring.metric_rollup(samples_df, [300, 3600]).drop(
        *monitoring.SERIES_KEY
    )
    five_minute_rows = [
        (300, get_sample_time(0), 1, 1.0, 1.0, 1.0),
        (300, get_sample_time(300), 1, 5.0, 5.0, 5.0),
    ]
    assert_rows(
        result_df, [*five_minute_rows, (3600, get_sample_time(0), 2, 6.0, 5.0, 3.0)]
    )


def test_alarms_handle_exact_threshold_empty_windows_and_open_episodes(spark):
    samples_df = create_samples_df(
        spark, sample(0, 0.5), sample(299, 0.5), sample(600, 0.99), sample(900, None)
    )
    rules = [alarm_rule(), alarm_rule(rule_name="strict", missing_breaches=True)]
    alarm_args = (
        samples_df,
        rows.create_df(spark, ALARM_RULES_SCHEMA, rules),
        get_sample_time(0),
        get_sample_time(1200),
    )
    timeline = (
        monitoring.alarm_timeline(*alarm_args)
        .orderBy("rule_name", "window_start")
        .collect()
    )
    assert [row.has_data for row in timeline] == [True, False] * 4
    assert [
        row.state for row in timeline
    ] == "ALARM OK OK OK ALARM ALARM OK ALARM".split()
    assert_rows(
        monitoring.alarm_episodes(*alarm_args).drop("resource_name"),
        [
            ("errors", get_sample_time(0), get_sample_time(300), 1, 0, False),
            ("strict", get_sample_time(0), get_sample_time(600), 2, 1, False),
            ("strict", get_sample_time(900), get_sample_time(1200), 1, 1, True),
        ],
    )


def test_trips_exactly_300_seconds_apart_are_poolable_across_hour_boundary(spark):
    trips_df = trips(
        spark,
        *(silver_trip(add_seconds(offset)) for offset in (3450, 3450, 3750, 4050.001))
    )
    assert_rows(timing.poolable_trips(trips_df), [(4, 4, 3, 3, 75.0)])


def test_next_pickup_wait_includes_exactly_one_hour_and_excludes_zero(spark):
    arrivals = [silver_trip(seconds=seconds) for seconds in (899, 900, 3000, 4500)]
    trips_df = trips(
        spark, *arrivals, silver_trip(add_seconds(4500), pulocationid=7, dolocationid=9)
    )
    assert_rows(
        timing.next_pickup_wait(trips_df),
        [
            (7, 8, 3, 2, 2550.0, 3600.0),
            (7, 9, 1, 0, None, None),
            (9, 9, 1, 0, None, None),
        ],
    )


def test_peak_concurrency_treats_dropoff_time_as_exclusive(spark):
    intervals = [
        (0, 3700),
        (3000, 600),
        (3600, 50),
        (3650, 900),
        (3650, 900),
        (3700, 60),
    ]
    trips_df = trips(
        spark,
        *(silver_trip(add_seconds(start), seconds) for start, seconds in intervals)
    )
    assert_rows(
        timing.peak_concurrent_trips(trips_df),
        [("yellow", PICKUP_TIME.date(), 6, 3, add_seconds(3650))],
    )


def test_daily_trend_weekday_heatmap_and_demand_spikes(spark):
    trip_counts_by_day = {0: 2, 7: 3, 13: 2, 21: 7, 28: 10}
    days = (day for day, count in trip_counts_by_day.items() for _ in range(count))
    trips_df = trips(
        spark, *(silver_trip(add_seconds(day * SECONDS_PER_DAY)) for day in days)
    )
    assert_rows(
        demand.daily_demand_trend(trips_df).drop("pulocationid", "trip_count"),
        [
            (date(2026, 2, 9), 2 / 7, None, 2),
            (date(2026, 2, 16), 3 / 7, 50.0, 5),
            (date(2026, 2, 22), 5 / 7, None, 7),
            (date(2026, 3, 2), 1.0, None, 7),
            (date(2026, 3, 9), 10 / 7, 300 / 7, 17),
        ],
    )
    zero_trip_rows = [("North", hour, *[0] * 8) for hour in range(24) if hour != 8]
    assert_rows(
        demand.weekday_hour_heatmap(trips_df),
        [*zero_trip_rows, ("North", 8, 2, 22, *[0] * 5, 24)],
    )
    assert_rows(
        demand.demand_spikes(trips_df),
        [(4, add_seconds(28 * SECONDS_PER_DAY), 10, 3.0, 3.5)],
    )


def test_rank_movement_compares_with_previous_month_with_trips(spark):
    pickups = [("01", 4), ("01", 7), ("03", 7), ("03", 7), ("03", 9)]
    trips_df = trips(
        spark, *(silver_trip(month=month, pulocationid=zone) for month, zone in pickups)
    )
    result_df = demand.peak_zone_rank_movement(trips_df).drop(
        "taxi_type", "is_rush_hour", "year"
    )
    january_rows = [("01", 1, 4, 1, None, None), ("01", 2, 7, 1, None, None)]
    assert_rows(
        result_df, [*january_rows, ("03", 1, 7, 2, 2, 1), ("03", 2, 9, 1, None, None)]
    )


def test_market_share_excludes_duplicate_and_out_of_month_trips(spark):
    fhv_trips = [raw_trip(add_seconds(offset)) for offset in range(3)]
    feeds = rows.feeds(
        spark, yellow=[raw_trip()] * 2, green=[raw_trip(month="03")], fhv=fhv_trips
    )
    result_df = demand.feed_market_share(feeds, rows.zones(spark))
    assert_rows(result_df, [(*FEBRUARY, "North", 1, 0, 3, 25.0, 0.0, 75.0)])


def test_flows_between_two_zones(spark):
    trips_df = trips(
        spark,
        silver_trip(seconds=3600, fare_amount=50.0),
        silver_trip(add_seconds(7200), fare_amount=30.0),
        silver_trip(dolocationid=4, fare_amount=20.0),
    )
    assert_rows(
        flows.zone_net_flow(trips_df),
        [
            (4, 8, 2, 1, -1, -1),
            (4, 10, 1, 0, -1, -2),
            (7, 9, 0, 1, 1, 1),
            (7, 10, 0, 1, 1, 2),
        ],
    )
    assert_rows(
        flows.top_destinations(trips_df, rows.zones(spark)),
        [(4, 1, 7, "Airfield", 2, 200 / 3, 40.0), (4, 2, 4, "Docks", 1, 100 / 3, 20.0)],
    )
    assert_rows(
        flows.route_revenue_concentration(trips_df),
        [
            (*FEBRUARY, 4, 7, 8000, 1, 80.0, True),
            (*FEBRUARY, 4, 4, 2000, 2, 100.0, False),
        ],
    )
    assert_rows(flows.rush_hour_slowdown(trips_df), [(4, 7, 1, 1, 3.0, 12.0, 4.0)])
    assert_rows(
        flows.service_zone_flows(trips_df, rows.zones(spark)).drop(
            "year", "month", "taxi_type"
        ),
        [("core", "airport", 2, 80.0, 3.0, 80.0), ("core", "core", 1, 20.0, 3.0, 20.0)],
    )


def test_revenue_change_decomposes_into_volume_price_and_mix(spark):
    trip_fares = [
        ("01", 7, 10.0),
        ("01", 8, 30.0),
        ("03", 7, 12.0),
        ("03", 7, 12.0),
        ("03", 9, 50.0),
    ]
    trip_fares.append(("04", 8, 40.0))
    records = [
        silver_trip(month=month, dolocationid=zone, fare_amount=fare)
        for month, zone, fare in trip_fares
    ]
    assert_rows(
        fares.revenue_change_bridge(trips(spark, *records)).drop("taxi_type", "year"),
        [
            ("03", 3, 2, 2, 74.0, 40.0, 20.0, 4.0, 10.0),
            ("04", 1, 3, 0, 40.0, 74.0, -148 / 3, 0.0, 46 / 3),
        ],
    )


def test_row_is_reported_for_every_data_test_it_fails(spark):
    staged_df = stage(
        trips(spark, silver_trip(fare_amount=2.0, payment_type=0, taxi_type="fhv"))
    )
    violations_df = data_tests.find_all_violations(
        staged_df, marts.build_all_marts(staged_df, marts.shared_totals(staged_df))
    )
    assert_rows(
        violations_df.select(*violations_df.columns[:5], "pickup_datetime"),
        [
            ("staged_trips", "accepted_values", "taxi_type", "fhv", None, PICKUP_TIME),
            ("staged_trips", "accepted_values", "payment_type", None, 0.0, PICKUP_TIME),
            ("staged_trips", "expression", "fare_amount", None, 2.0, PICKUP_TIME),
            (marts.DEMAND_MART, "expression", "avg_fare", None, 2.0, None),
        ],
    )


def test_day_coverage_flags_low_volume_and_missing_days_in_truncated_files(spark):
    days = [datetime(2026, 2, day) for day in range(1, 29)]
    yellow_trips = [raw_trip(day) for day in days[:10] * 100 + days[10:]]
    feeds = rows.feeds(spark, yellow=yellow_trips, green=list(map(raw_trip, days[:-1])))
    low_volume_rows = [
        ("yellow", *FEBRUARY, day.date(), 1, 100.0, "thin") for day in days[10:]
    ]
    missing_day_row = ("green", *FEBRUARY, date(2026, 2, 28), 0, 1.0, "missing")
    assert_rows(audits.feed_day_coverage(feeds), [*low_volume_rows, missing_day_row])


def test_reload_preview_and_rule_audit_detect_stale_columns(spark):
    stale_trips = [
        silver_trip(add_seconds(1), pickup_zone="Old Docks"),
        silver_trip(add_seconds(2), tip_pct=2.0),
    ]
    silver_df = trips(
        spark,
        *[silver_trip()] * 2,
        *stale_trips,
        silver_trip(add_seconds(3), seconds=59)
    )
    raw_feeds = rows.feeds(
        spark, yellow=[raw_trip(add_seconds(offset)) for offset in (0, 1, 2, 4)]
    )
    preview_df = reconciliation.reload_preview(
        silver_df, clean(normalize(raw_feeds), rows.zones(spark))
    )
    assert_rows(preview_df, [(*FEBRUARY, "yellow", 1, 1, 2, 1, 1, -10.0)])
    expected_findings = [
        (*FEBRUARY, "yellow", name, 1, 5)
        for name in ("stale_tip_pct", "breaks_duration")
    ]
    assert_rows(reconciliation.rule_audit(silver_df), expected_findings)


def test_manifest_uses_latest_object_version_and_audit_counts_noncurrent_bytes(spark):
    manifest_df = freshness.landing_manifest(
        create_bronze_objects_df(spark), [Period(*FEBRUARY)]
    )
    not_found_rows = [
        (feed, "not_found", 0, None, None, 1, 2) for feed in ("green", "fhv")
    ]
    success_row = ("yellow", "success", 3, 3, datetime(2026, 4, 1), 1, 2)
    assert_rows(
        manifest_df.drop("bucket_name", "year", "month"), [success_row, *not_found_rows]
    )
    audit_df = usage.bronze_storage_audit(
        create_bronze_objects_df(spark), datetime(2026, 5, 1)
    )
    assert_rows(audit_df, [("main", 2, 4, 5123, 120, 5000, 100)])


def test_scan_costs_reset_monthly_and_error_rates_reset_daily(spark):
    scans = [
        (0, 2.0**40),
        (1, 2.0**29),
        (SECONDS_PER_DAY, 2.0**30),
        (11 * SECONDS_PER_DAY, 2.0**40),
    ]
    samples_df = create_samples_df(
        spark, *(sample(*scan, "query_bytes_scanned") for scan in scans)
    )
    costs_df = usage.query_scan_costs(samples_df)
    assert_rows(
        costs_df.select("query_count", "queries_at_limit", "cost_month_to_date"),
        [(2, 1, 5 + 5 / 2048), (1, 1, 5 + 15 / 2048), (1, 1, 5.0)],
    )
    duration_samples = [
        sample(0, 100.0, "ingest_duration_ms"),
        sample(9, 300.0, "ingest_duration_ms"),
    ]
    count_samples = [
        sample(0, 8.0, "ingest_invocations"),
        sample(SECONDS_PER_DAY - 1, 2.0),
        sample(SECONDS_PER_DAY, 1.0),
    ]
    assert_rows(
        usage.ingest_reliability(
            create_samples_df(spark, *duration_samples, *count_samples)
        ).drop("resource_name", "day"),
        [(8.0, 2.0, 200.0, 300.0, 25.0), (0.0, 1.0, None, None, None)],
    )
