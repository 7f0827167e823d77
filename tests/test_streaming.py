"""Tests that streaming results are independent of batching, arrival order, failures and restarts."""

import os
import time
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from farelake.jobs.silver import trips_table
from farelake.plans import QUERIES, streams
from farelake.plans.sql import load_statement
from farelake.sources.partitioned import PartitionedTable
from farelake.sources.tables import SourceTables
from farelake.streaming import trips
from farelake.streaming.runner import Runner
from farelake.streaming.upsert import Ledger
from tests import odd_tables
from tests.comparison import assert_matches_sql, assert_rows, values
from tests.faults import InjectedFailure, inject_failure
from tests.rows import (
    SAMPLE_TIME,
    ZONES,
    add_file,
    add_seconds,
    raw_trip,
    alarm_rule,
    sample,
    write_tables,
)

FEEDS = ("yellow_tripdata", "green_tripdata")
HISTORY = "trip_history"
SAMPLES = "metric_samples"

# Streaming source tables for each query.
STREAMING_JOB_SOURCES = {
    "stream_silver_load": FEEDS,
    "stream_zone_hourly_demand": FEEDS,
    "stream_sliding_borough_demand": [HISTORY],
    "stream_payment_mart": [HISTORY],
    "stream_quality_counts": FEEDS,
    "stream_fare_alerts": FEEDS,
    "stream_fare_reversals": FEEDS,
    "stream_metric_rollup": [SAMPLES],
    "stream_metric_alarms": [SAMPLES],
    "stream_error_bursts": [SAMPLES],
}


@pytest.fixture
def runner(tmp_path):
    return Runner(str(tmp_path / "job"))


@pytest.fixture
def folder(tmp_path):
    return write_tables(
        tmp_path / "tables", zone_lookup=ZONES, alarm_rules=[alarm_rule()]
    )


def fail_before_commit():
    """Return a patch that fails a micro-batch after it is written but before Spark commits it."""
    original_on_batches = Runner.on_batches

    def on_batches(runner, name, stream_df, write_batch, *state_args):
        def write_and_fail(*batch_args):
            write_batch(*batch_args)
            raise InjectedFailure

        return original_on_batches(runner, name, stream_df, write_and_fail, *state_args)

    return mock.patch.object(Runner, "on_batches", on_batches)


@pytest.mark.parametrize("name", STREAMING_JOB_SOURCES)
def test_incremental_runs_with_replay_match_batch_result(spark, tmp_path, runner, name):
    tables = odd_tables.generate_source_tables(seed=11)
    streaming_tables = {
        table: tables.pop(table) for table in STREAMING_JOB_SOURCES[name]
    }
    folder = write_tables(tmp_path / "tables", **tables)
    for run_index in range(3):
        for table, rows in streaming_tables.items():
            # Backdate each run's files by one more year to simulate a restore from an archive.
            mtime = time.time() - run_index * 365 * 86400
            os.utime(add_file(folder, table, rows[run_index::3]), (mtime, mtime))
        if run_index == 1 and name != "stream_fare_alerts":
            with fail_before_commit(), pytest.raises(StreamingQueryException):
                QUERIES[name](spark, folder, runner)
        else:
            result_df = QUERIES[name](spark, folder, runner)
    assert_matches_sql(result_df, load_statement(name), folder)


def test_later_trip_versions_are_upserted_deleted_or_ignored_in_silver(
    spark, folder, runner
):
    for fare, expected_fares in [
        (600.0, []),
        (12.0, [12.0]),
        (11.0, [11.0]),
        (-11.0, []),
        (5.0, []),
    ]:
        add_file(folder, FEEDS[0], [raw_trip(fare_amount=fare)])
        assert (
            values(streams.stream_silver_load(spark, folder, runner), "fare_amount")
            == expected_fares
        )


def test_new_trips_are_appended_once_without_rewriting_silver(spark, folder, runner):
    table = trips_table(spark, runner.path("silver"))
    add_file(folder, FEEDS[0], [raw_trip()])
    with inject_failure(PartitionedTable, "append", after_call=True):
        with pytest.raises(StreamingQueryException):
            streams.stream_silver_load(spark, folder, runner)
    [first_file] = table.read().inputFiles()

    add_file(folder, FEEDS[0], [raw_trip(), raw_trip(add_seconds(1))])
    assert streams.stream_silver_load(spark, folder, runner).count() == 2
    assert first_file in table.read().inputFiles()


def test_late_sample_can_retract_breach(spark, folder, runner):
    for value, expected in [(1.0, ("ALARM", 1, SAMPLE_TIME)), (-1.0, ("OK", 0, None))]:
        add_file(folder, SAMPLES, [sample(10, value)])
        alarms_df = streams.stream_metric_alarms(spark, folder, runner)
        assert_rows(
            alarms_df.select("state", "breach_windows", "last_breach"), [expected]
        )


def test_late_sample_can_merge_two_bursts(spark, folder, runner):
    for offsets, expected_counts in [((0, 3600), [1, 1]), ((1800,), [3])]:
        add_file(folder, SAMPLES, [sample(offset, 1.0) for offset in offsets])
        assert (
            values(streams.stream_error_bursts(spark, folder, runner), "sample_count")
            == expected_counts
        )


def test_burst_can_span_midnight(spark, folder, runner):
    add_file(folder, SAMPLES, [sample(offset, 1.0) for offset in (-900, 900, 2701)])
    bursts_df = streams.stream_error_bursts(spark, folder, runner)
    assert_rows(bursts_df.select("sample_count"), [(2,), (1,)])


def test_ledger_reads_bounded_file_count_and_prunes_other_days(spark, runner):
    df = spark.range(4).selectExpr("id", "string(id) AS day")
    ledger = Ledger.like(df, runner.path("ledger"))
    ledger.record(df, 0)
    for batch_id in range(1, 12):
        previous_df = ledger.record(df.filter("id = 2"), batch_id)
        assert len(previous_df.inputFiles()) <= 6
        assert all("/day=2/" in file for file in previous_df.inputFiles())
    assert sorted(values(previous_df, "batch")) == list(range(11))


@pytest.mark.parametrize(("wanted", "stores"), [(None, 4), (3, 3)])
def test_state_partitions_use_session_default_or_runner_override(
    spark, odd_dir, tmp_path, wanted, stores
):
    streams.stream_quality_counts(
        spark, odd_dir, Runner(str(tmp_path), state_partitions=wanted)
    )
    assert (
        len(list(Path(tmp_path, "checkpoints/counts/state/0").glob("[0-9]*"))) == stores
    )


def test_samples_over_an_hour_late_are_quarantined(spark, folder, runner):
    add_file(folder, SAMPLES, [sample(0, 1.0, delay=3600), sample(0, 2.0, delay=3601)])
    rollup_df = streams.stream_metric_rollup(spark, folder, runner)
    assert_rows(
        rollup_df.select("sample_count", "late_count", "value_sum"), [(1, 1, 1.0)]
    )
    assert values(spark.read.parquet(runner.path("late_samples")), "metric_value") == [
        2.0
    ]


def test_job_leaves_session_config_unchanged(spark, folder, runner):
    original_conf = spark.conf.getAll
    streams.stream_sliding_borough_demand(spark, folder, runner)
    assert spark.conf.getAll == original_conf


def test_job_with_trigger_interval_keeps_processing_new_files(spark, folder, tmp_path):
    stream_df = SourceTables(spark, folder).stream(FEEDS[0])
    job = trips.quality_counts(
        stream_df, "yellow", Runner(f"{tmp_path}/job", "100 milliseconds")
    )
    [query] = job.queries
    for _ in range(2):
        add_file(folder, FEEDS[0], [raw_trip(fare_amount=1.0)])
        time.sleep(0.3)
        query.processAllAvailable()
    job.stop()
    assert values(job.read(), "bad_fare") == [2]
