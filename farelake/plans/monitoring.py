"""Monitoring queries for the lake: freshness, landed files, metrics, alarms and costs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import freshness, monitoring, usage
from farelake.periods import Period
from farelake.plans.inputs import history
from farelake.sources.tables import SourceTables

# Default timestamps and periods for these queries.
MORNING_CHECKS = tuple(datetime(2026, 2, day, 6) for day in (3, 4, 5))
LISTED_AT = datetime(2026, 5, 1, 6)
EXPECTED_PERIODS = tuple(Period("2025", "08").through(Period("2026", "05")))
ALARMS_FROM = datetime(2026, 4, 17)
ALARMS_UNTIL = datetime(2026, 5, 1)


def _read_bronze_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceTables(spark, data_dir).read("bronze_objects")


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceTables(spark, data_dir).read("metric_samples")


def _read_alarm_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return SourceTables(spark, data_dir).read("alarm_rules")


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: Sequence[datetime] = MORNING_CHECKS
) -> DataFrame:
    """Check silver table freshness by latest pickup: warn after 25 hours, error after 48."""
    return freshness.source_freshness(history(spark, data_dir), as_of)


def bronze_freshness(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[Period] = EXPECTED_PERIODS,
    as_of: datetime = LISTED_AT,
) -> DataFrame:
    """Flag bronze months that have no files, or none from the last 26 hours."""
    return freshness.bronze_freshness(
        _read_bronze_objects(spark, data_dir), periods, as_of
    )


def landing_manifest(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = EXPECTED_PERIODS
) -> DataFrame:
    """Report which expected feed files are present per bucket and month."""
    return freshness.landing_manifest(_read_bronze_objects(spark, data_dir), periods)


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metric samples into five-minute, hourly and daily series for the dashboard."""
    return monitoring.metric_rollup(_read_metric_samples(spark, data_dir))


def metric_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each threshold rule on every window that has data."""
    return monitoring.metric_alarms(
        _read_metric_samples(spark, data_dir), _read_alarm_rules(spark, data_dir)
    )


def metric_alarm_timeline(
    spark: SparkSession,
    data_dir: str,
    start: datetime = ALARMS_FROM,
    end: datetime = ALARMS_UNTIL,
) -> DataFrame:
    """Return each alarm's state for every window in a time range, including empty windows."""
    return monitoring.alarm_timeline(
        _read_metric_samples(spark, data_dir),
        _read_alarm_rules(spark, data_dir),
        start,
        end,
    )


def alarm_episodes(
    spark: SparkSession,
    data_dir: str,
    start: datetime = ALARMS_FROM,
    end: datetime = ALARMS_UNTIL,
) -> DataFrame:
    """Return each alarm episode with the times it fired and cleared."""
    return monitoring.alarm_episodes(
        _read_metric_samples(spark, data_dir),
        _read_alarm_rules(spark, data_dir),
        start,
        end,
    )


def etl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize elapsed time and failed tasks per ETL run, and flag slow runs."""
    return monitoring.etl_run_summary(_read_metric_samples(spark, data_dir))


def ingest_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily invocations, error rate and duration per ingest function."""
    return usage.ingest_reliability(_read_metric_samples(spark, data_dir))


def query_scan_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bytes scanned, cost and queries at the scan limit per query group."""
    return usage.query_scan_costs(_read_metric_samples(spark, data_dir))


def bronze_storage_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = LISTED_AT
) -> DataFrame:
    """Report bytes per bucket in objects that are superseded, unexpected or due for archival."""
    return usage.bronze_storage_audit(_read_bronze_objects(spark, data_dir), as_of)
