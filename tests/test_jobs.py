"""Tests for batch job outputs, including idempotent reruns and recovery from partial failures."""

import csv
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from farelake import Period
from farelake.jobs import corrections, daily, gold, maintenance, silver
from farelake.jobs.export import export_reports
from farelake.jobs.landing import land_feeds
from farelake.jobs.quarantine import quarantine_rejected
from farelake.operators.cleaning import deduplicate, normalize
from farelake.operators.marts import DEMAND_MART, MARTS
from farelake.operators.reconciliation import rule_audit
from farelake.operators.staging import stage
from farelake.periods import PERIOD_COLUMNS, list_periods
from farelake.schemas import SILVER_TRIPS_SCHEMA
from farelake.sources.bronze import (
    BronzePartition,
    list_bronze_partitions,
    read_bronze_partition,
)
from farelake.sources.partitioned import PartitionedTable
from farelake.sources.zones import write_zones
from tests import rows
from tests.comparison import assert_rows, values
from tests.faults import InjectedFailure, inject_failure
from tests.rows import add_seconds, raw_trip, silver_trip

JANUARY, FEBRUARY, MARCH = Period("2026", "01").through(Period("2026", "03"))
IN_JANUARY = datetime(2026, 1, 5, 8)
IN_MARCH = datetime(2026, 3, 2, 8)


@pytest.fixture
def trips(spark, lake):
    """Seed the lake with zones, one January trip and two February trips; return the silver table."""
    february_trips = [silver_trip(fare_amount=99.0), silver_trip(taxi_type="green")]
    table = silver.trips_table(spark, lake.silver)
    table.store(rows.history(spark, [silver_trip(IN_JANUARY), *february_trips]))
    write_zones(rows.zones(spark), lake.bronze)
    return table


def read_fares(table):
    return table.read().select("month", "taxi_type", "fare_amount")


def test_landing_preserves_raw_rows_and_overwrites_only_target_partitions(spark, lake):
    raw_trips = [raw_trip(fare_amount=None)] * 2 + [raw_trip(IN_MARCH)]
    feeds = rows.feeds(spark, yellow=raw_trips, green=raw_trips)
    land_feeds(spark, feeds, [FEBRUARY, MARCH], lake.bronze)
    report_df = land_feeds(spark, {"green": feeds["green"]}, [FEBRUARY], lake.bronze)

    expected = [
        ("yellow", "not_found", 0),
        ("green", "success", 2),
        ("fhv", "not_found", 0),
    ]
    assert_rows(report_df.select("taxi_type", "status", "row_count"), expected)
    assert len(list_bronze_partitions(spark, lake.bronze)) == 4
    for feed, raw_df in feeds.items():
        bronze_df = read_bronze_partition(
            spark, lake.bronze, BronzePartition(FEBRUARY, feed)
        )
        assert bronze_df.dtypes == raw_df.dtypes
        assert_rows(bronze_df, raw_df.filter(FEBRUARY.matches()).collect())


def test_load_month_overwrites_period_and_reports_row_counts(spark, lake, trips):
    yellow = [
        raw_trip(),
        raw_trip(),
        raw_trip(add_seconds(1), fare_amount=1.0),
        raw_trip(IN_MARCH),
    ]
    land_feeds(spark, rows.feeds(spark, yellow=yellow), [FEBRUARY, MARCH], lake.bronze)
    for _ in range(2):
        summary_df = silver.load_month(spark, FEBRUARY, lake.bronze, lake.silver)
        assert_rows(
            summary_df, [("2026", "02", "yellow", 3, 1, 2, 10.0, 2.0, "loaded")]
        )
        assert_rows(read_fares(trips), [("01", "yellow", 10.0), ("02", "yellow", 10.0)])


def test_load_month_without_bronze_files_preserves_existing_trips(spark, lake, trips):
    assert silver.load_month(spark, JANUARY, lake.bronze, lake.silver).isEmpty()
    assert trips.read([JANUARY]).count() == 1


def test_backfill_handles_schema_drift_and_resumes_incomplete_months(
    spark, lake, trips
):
    raw_df = rows.feeds(spark, yellow=[raw_trip(), raw_trip(IN_MARCH)])["yellow"]
    drifted_df = raw_df.withColumn("PULocationID", F.col("pulocationid").cast("int"))
    land_feeds(spark, {"yellow": raw_df}, [FEBRUARY], lake.bronze)
    land_feeds(spark, {"yellow": drifted_df}, [MARCH], lake.bronze)

    with inject_failure(silver, "_account", calls_allowed=1), pytest.raises(
        InjectedFailure
    ):
        silver.backfill(spark, JANUARY, MARCH, lake.bronze, lake.silver)
    load_log_df = silver.load_log_table(spark, lake.silver).read()
    assert sorted(values(load_log_df, "status")) == ["failed", "loaded"]
    [loaded_period] = list_periods(load_log_df.filter("status = 'loaded'"))
    loaded_files = trips.read([loaded_period]).inputFiles()

    summary_df = silver.backfill(spark, JANUARY, MARCH, lake.bronze, lake.silver)
    assert_rows(summary_df.select("month", "silver_rows"), [("02", 1), ("03", 1)])
    assert_rows(
        read_fares(trips), [(month, "yellow", 10.0) for month in ("01", "02", "03")]
    )
    assert trips.read([loaded_period]).inputFiles() == loaded_files


def test_backfill_reloads_only_months_with_late_or_changed_feeds(spark, lake, trips):
    def land_and_backfill(**feeds):
        land_feeds(spark, rows.feeds(spark, **feeds), [FEBRUARY, MARCH], lake.bronze)
        silver.backfill(spark, FEBRUARY, MARCH, lake.bronze, lake.silver)
        return sorted(values(trips.read([FEBRUARY]), "fare_amount"))

    assert land_and_backfill(yellow=[raw_trip(), raw_trip(IN_MARCH)]) == [10.0]
    march_files = trips.read([MARCH]).inputFiles()
    assert land_and_backfill(green=[raw_trip(fare_amount=7.0)]) == [7.0, 10.0]
    assert land_and_backfill(green=[raw_trip(fare_amount=8.0)]) == [8.0, 10.0]
    assert trips.read([MARCH]).inputFiles() == march_files


def test_load_month_logs_dropped_row_count_when_month_is_emptied(
    spark, lake, trips, caplog
):
    land_feeds(spark, rows.feeds(spark, fhv=[raw_trip()]), [FEBRUARY], lake.bronze)
    summary_df = silver.load_month(spark, FEBRUARY, lake.bronze, lake.silver)
    assert_rows(summary_df.select("status", "dropped_rows"), [("emptied", 2)])
    assert trips.read([FEBRUARY]).isEmpty()
    assert "its 2 silver rows go" in caplog.text


def test_mart_rebuild_keeps_data_on_failure_and_drops_deleted_periods(
    spark, lake, trips
):
    def get_mart_months():
        return set(
            map(
                tuple,
                gold.mart_inventory(spark, lake).select("mart", "month").collect(),
            )
        )

    silver.register_silver(spark, lake)
    gold.build_marts(spark, lake)
    trips.replace([FEBRUARY], trips.no_rows())
    silver.register_silver(spark, lake)
    failing_df = stage(trips.read()).filter(
        "assert_true(fare_amount < 0, 'made-up fault') IS NULL"
    )
    with mock.patch.object(gold, "publish_staging", return_value=failing_df):
        with pytest.raises(Exception, match="made-up fault"):
            gold.build_marts(spark, lake)
    assert get_mart_months() == {
        (name, month) for name in MARTS for month in ("01", "02")
    }
    gold.build_marts(spark, lake)
    assert get_mart_months() == {(name, "01") for name in MARTS}


def test_interrupted_compaction_recovers_within_file_size_limit(spark, lake, trips):
    for _ in range(3):
        trips.append(rows.history(spark, [silver_trip()] * 40).coalesce(1))
    expected = trips.read().collect()
    green_files = trips.read([(*FEBRUARY, "green")]).inputFiles()
    max_file_bytes = sum(trips.file_sizes([FEBRUARY])[(*FEBRUARY, "yellow")]) // 2 + 1
    with inject_failure(PartitionedTable, "_overwrite"), pytest.raises(InjectedFailure):
        maintenance.compact(spark, lake.silver, [FEBRUARY], max_file_bytes)
    trips.recover()
    assert len(trips.read([(*FEBRUARY, "yellow")]).inputFiles()) == 2
    report_df = maintenance.compact(spark, lake.silver, [FEBRUARY, MARCH])
    assert_rows(
        report_df.drop(*PERIOD_COLUMNS),
        [("yellow", 2, 1, 121, 1299.0), ("green", 1, 1, 1, 10.0)],
    )
    assert_rows(trips.read(), expected)
    assert trips.read([(*FEBRUARY, "green")]).inputFiles() == green_files


def test_repair_keeps_or_quarantines_each_row_exactly_once_across_reruns(
    spark, lake, trips
):
    def run_repair():
        periods = [JANUARY, FEBRUARY, MARCH]
        return maintenance.repair(
            spark, lake.silver, periods, rows.zones(spark), lake.removed
        )

    stale_trip = silver_trip(pickup_zone="Old Docks", tip_pct=1.0)
    invalid_trips = [
        silver_trip(taxi_type="fhv"),
        silver_trip(IN_MARCH, 59, fare_amount=2.0),
    ]
    trips.append(rows.history(spark, [stale_trip, stale_trip, *invalid_trips]))
    january_files = trips.read([JANUARY]).inputFiles()
    with inject_failure(PartitionedTable, "rewrite"), pytest.raises(InjectedFailure):
        run_repair()
    files_after_repair = set(run_repair().inputFiles())
    assert set(january_files) < files_after_repair == set(run_repair().inputFiles())

    expected = [silver_trip(IN_JANUARY), silver_trip(), silver_trip(taxi_type="green")]
    assert_rows(trips.read(), rows.history(spark, expected).collect())
    assert rule_audit(trips.read()).isEmpty()
    removed_df = maintenance.removed_trips(spark, lake.removed).read()
    assert_rows(
        removed_df.select("reason", "fare_amount", "tip_pct"),
        [("repeat", 99.0, 20.0), ("repeat", 10.0, 1.0), ("feed", 10.0, 20.0)]
        + [("fare,duration", 2.0, 20.0)],
    )


def test_repair_deduplicates_only_candidate_rows(spark, lake):
    valid_trips = [silver_trip(add_seconds(offset)) for offset in range(200)]
    bad_trips = [
        silver_trip(),
        silver_trip(add_seconds(1), fare_amount=-10.0),
        silver_trip(seconds=5),
    ]
    table = silver.trips_table(spark, lake.silver)
    table.store(
        rows.history(
            spark, [*valid_trips, *bad_trips, silver_trip(IN_MARCH, tip_pct=1.0)]
        )
    )
    candidate_counts = []

    def deduplicate_spy(candidates_df):
        candidate_counts.append(candidates_df.count())
        return deduplicate(candidates_df)

    with mock.patch.object(maintenance, "deduplicate", deduplicate_spy):
        maintenance.repair(
            spark, lake.silver, [FEBRUARY, MARCH], rows.zones(spark), lake.removed
        )

    assert candidate_counts == [5]
    expected = [valid_trips[0], *valid_trips[2:], silver_trip(IN_MARCH)]
    assert_rows(table.read(), rows.history(spark, expected).collect())
    assert_rows(
        maintenance.removed_trips(spark, lake.removed)
        .read()
        .select("reason", "fare_amount"),
        [("repeat", 10.0), ("repeat", 10.0), ("fare", -10.0), ("duration", 10.0)],
    )


def test_repair_keeps_unique_trips_despite_duplicate_filter_false_positives(
    spark, lake
):
    valid_trips = [silver_trip(add_seconds(offset)) for offset in range(200)]
    table = silver.trips_table(spark, lake.silver)
    table.store(rows.history(spark, valid_trips + valid_trips[:100]))
    with mock.patch("farelake.operators.repeats._FILTER_WORDS", 1):
        maintenance.repair(
            spark, lake.silver, [FEBRUARY], rows.zones(spark), lake.removed
        )
    assert_rows(table.read(), rows.history(spark, valid_trips).collect())
    removed_df = maintenance.removed_trips(spark, lake.removed).read()
    assert values(removed_df, "reason") == ["repeat"] * 100


def test_refresh_period_matches_full_rebuild_and_preserves_other_periods(
    spark, lake, trips
):
    def list_january_files():
        return sorted(Path(lake.gold).glob("*/year=2026/month=01/part-*"))

    silver.register_silver(spark, lake)
    gold.build_marts(spark, lake)
    original_files = list_january_files()
    for reloaded_trips in ([silver_trip(fare_amount=7.0, payment_type=2)], []):
        trips.replace([FEBRUARY], rows.history(spark, reloaded_trips))
        silver.register_silver(spark, lake)
        assert values(gold.validate(spark, lake, [FEBRUARY]), "is_valid") == [False]
        gold.refresh_period(spark, lake, FEBRUARY)
        for name, build_mart in MARTS.items():
            rebuilt_df = build_mart(stage(trips.read()))
            assert_rows(
                spark.table(lake.table(name)).select(rebuilt_df.columns),
                rebuilt_df.collect(),
            )
    assert len(original_files) == 4
    assert list_january_files() == original_files


def test_export_is_sorted_overwrites_output_and_writes_header_when_empty(
    spark, lake, trips
):
    def read_csv_rows(report_name):
        files = sorted(Path(lake.results, report_name).glob("part-*"))
        return [
            row for file in files for row in csv.reader(file.read_text().splitlines())
        ]

    silver.register_silver(spark, lake)
    gold.build_marts(spark, lake)
    for period in (JANUARY, FEBRUARY):
        export_reports(spark, lake.database, period, lake.results)
    rankings = [(row[0], row[3]) for row in read_csv_rows("peak_demand_zones")]
    assert rankings == [("rank", "taxi_type"), ("1", "green"), ("2", "yellow")]
    assert [len(row) for row in read_csv_rows("fare_anomaly_zones")] == [8]


def test_daily_run_recovers_from_failure_at_any_stage_and_is_idempotent(
    spark, lake, trips
):
    feeds = rows.feeds(spark, yellow=[raw_trip()] * 2, fhv=[raw_trip()])
    for module, stage_name in (
        (daily, "land"),
        (silver, "_account"),
        (gold, "build_marts"),
    ):
        with inject_failure(module, stage_name, after_call=True), pytest.raises(
            InjectedFailure
        ):
            daily.run_period(spark, lake, FEBRUARY, feeds)
    for _ in range(2):
        summary_df = daily.run_period(spark, lake, FEBRUARY, feeds)
        assert_rows(summary_df, [("2026", "02", 2, 1, 2, 1, 1, 0, True)])
    assert spark.read.parquet(f"{lake.results}/data_tests").count() == 27


def test_daily_run_rejects_missing_or_stale_bronze_files(spark, lake, trips):
    feeds = rows.feeds(spark, yellow=[raw_trip()])
    tomorrow = datetime.now(UTC).replace(tzinfo=None) + timedelta(hours=27)
    with pytest.raises(daily.BronzeNotFresh, match="missing"):
        daily.run_period(spark, lake, MARCH, feeds)
    with pytest.raises(daily.BronzeNotFresh, match="stale"):
        daily.run_period(spark, lake, FEBRUARY, feeds, now=tomorrow)
    assert trips.read().count() == 3
    assert not spark.catalog.tableExists(lake.table(DEMAND_MART))


def test_late_trip_merge_is_idempotent_and_preserves_other_partitions(spark, trips):
    old_pickup_time = datetime(2009, 1, 5, 8)
    february_files = trips.read([FEBRUARY]).inputFiles()
    updates = {"fare_amount": 20.0, "tip_amount": 1.0, "total_amount": None}
    late_trips = [
        raw_trip(IN_JANUARY, month="02", fare_amount=5.0),
        raw_trip(IN_JANUARY, month="03", trip_distance=9.0, **updates),
        raw_trip(old_pickup_time, year="2026", month="03"),
    ]
    late_df = normalize(rows.feeds(spark, yellow=late_trips))
    with inject_failure(PartitionedTable, "append"), pytest.raises(InjectedFailure):
        corrections.merge_late_trips(trips, late_df, rows.zones(spark))

    expected = [
        silver_trip(IN_JANUARY, tip_pct=5.0, **updates),
        silver_trip(old_pickup_time),
    ]
    for expected_inserts in (1, 0):
        summary_df = corrections.merge_late_trips(trips, late_df, rows.zones(spark))
        assert sum(values(summary_df, "inserted_rows")) == expected_inserts
        assert_rows(
            trips.read().filter(~FEBRUARY.matches()),
            [[trip[name] for name in SILVER_TRIPS_SCHEMA.names] for trip in expected],
        )
    assert trips.read([FEBRUARY]).inputFiles() == february_files


def test_relabelling_rewrites_only_outdated_partitions(spark, trips):
    original_files = trips.read().inputFiles()
    trips.store(rows.history(spark, [silver_trip(IN_MARCH, pickup_zone=None)] * 2))
    for expected_changes in (2, 0):
        summary_df = corrections.relabel_zones(trips, rows.zones(spark))
        assert sum(values(summary_df, "changed_rows")) == expected_changes
    assert values(trips.read(), "pickup_zone") == ["Docks"] * 5
    assert set(original_files) < set(trips.read().inputFiles())


def test_quarantine_keeps_raw_columns_and_clears_when_source_is_corrected(spark, lake):
    invalid_feeds = rows.feeds(spark, yellow=[raw_trip(vendorid=5, fare_amount=0.0)])
    quarantine_rejected(spark, invalid_feeds, lake.rejected)
    assert_rows(
        spark.read.parquet(lake.rejected).select("vendorid", "broken_rules"),
        [(5, "fare")],
    )
    corrected_feeds = rows.feeds(spark, yellow=[raw_trip()])
    assert quarantine_rejected(spark, corrected_feeds, lake.rejected).isEmpty()
