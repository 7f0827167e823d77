"""Queries that audit the raw feeds and reconcile the silver table against them."""

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs.quarantine import quarantine_rejected
from farelake.operators import audits, reconciliation
from farelake.operators.cleaning import clean
from farelake.periods import in_periods, list_periods
from farelake.plans.inputs import create_empty_lake, history, raw_rows, zones
from farelake.schemas import FEEDS
from farelake.sources.tables import SourceTables


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every raw row as either kept or dropped by the first cleaning rule it fails."""
    return audits.cleaning_audit(raw_rows(spark, data_dir))


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw rows that fail a cleaning rule, recording all rejection reasons."""
    feeds = SourceTables(spark, data_dir).feeds()
    return quarantine_rejected(spark, feeds, create_empty_lake(spark).rejected)


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips duplicated within a file, and the record that deduplication keeps."""
    return audits.duplicate_trip_groups(raw_rows(spark, data_dir))


def cross_file_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips duplicated across monthly files or across both feeds."""
    return audits.cross_file_repeats(raw_rows(spark, data_dir))


def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose partition month differs from their pickup month."""
    return audits.misfiled_trips(raw_rows(spark, data_dir))


def feed_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and low-volume days in each monthly file to detect truncated deliveries."""
    return audits.feed_day_coverage(SourceTables(spark, data_dir).feeds(FEEDS))


def raw_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column per feed and month to detect bad deliveries."""
    return audits.raw_feed_profile(SourceTables(spark, data_dir).feeds())


def zone_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location IDs in the feeds that are missing from the zone dimension."""
    tables = SourceTables(spark, data_dir)
    return audits.zone_lookup_misses(tables.feeds(FEEDS), tables.zones())


def charge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often billed totals differ from the sum of their charges, per vendor and month."""
    return audits.charge_reconciliation(SourceTables(spark, data_dir).feeds())


def fhv_base_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip volume and pickup zone completeness for each for-hire base."""
    return audits.fhv_base_reporting(SourceTables(spark, data_dir).read("fhv_tripdata"))


def silver_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit stored trips for violations of the current cleaning rules and stale derived columns."""
    return reconciliation.rule_audit(history(spark, data_dir))


def silver_reload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inserts, deletes and updates from reloading every month of the raw feeds."""
    raw_trips = raw_rows(spark, data_dir)
    stored_trips = history(spark, data_dir).filter(in_periods(list_periods(raw_trips)))
    return reconciliation.reload_preview(
        stored_trips, clean(raw_trips, zones(spark, data_dir))
    )
