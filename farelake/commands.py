"""CLI command implementations.

A command's parameters after `spark` become its CLI options, and its docstring is its help text.
Commands print their results, and those that run checks return whether the checks passed.
"""

import inspect
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.jobs import corrections, gold, landing, maintenance, silver, summaries
from farelake.jobs.daily import run_period
from farelake.jobs.export import export_reports
from farelake.jobs.quarantine import quarantine_rejected, quarantine_probable_duplicates
from farelake.lake import Lake
from farelake.operators.freshness import source_freshness
from farelake.operators.reports import REPORTS
from farelake.periods import Period
from farelake.plans import QUERIES
from farelake.schemas import METERED_FEEDS
from farelake.session import map_concurrently
from farelake.sources import bronze, storage, zones
from farelake.streaming.runner import Runner

# Well above the size of any saved report. Longer results are marked as truncated; use `--output`.
_MAX_DISPLAY_ROWS = 100_000


def _show(df: DataFrame) -> DataFrame:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)
    return df


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        _show(df)


def _register_tables(spark: SparkSession, lake: Lake) -> None:
    """Register the lake's tables, since the session may not have a persistent catalog."""
    silver.register_silver(spark, lake)
    gold.register_marts(spark, lake)


def publish_zones(spark: SparkSession, lake: Lake, source: str) -> None:
    """Validate a zone lookup CSV and publish it for subsequent loads."""
    zones.write_zones(
        zones.require_unique_ids(zones.read_zone_file(spark, source)), lake.bronze
    )


def land(
    spark: SparkSession, lake: Lake, source: str, period: Period, through: Period | None
) -> None:
    """Copy the feed files of one or more months into bronze, and report which were found."""

    def land_month(month: Period) -> DataFrame:
        return landing.land_feeds(
            spark, bronze.read_monthly_files(spark, source, month), [month], lake.bronze
        )

    for landing_report in map_concurrently(
        spark, land_month, period.through(through or period)
    ):
        _show(landing_report)


def load(spark: SparkSession, lake: Lake, period: Period) -> None:
    """Clean a month of bronze data and load it into the silver table."""
    _show(silver.load_month(spark, period, lake.bronze, lake.silver))
    silver.register_silver(spark, lake)


def backfill(
    spark: SparkSession, lake: Lake, first: Period, last: Period, reload: bool
) -> None:
    """Backfill the silver table from a range of bronze months, skipping unchanged months."""
    _show(silver.backfill(spark, first, last, lake.bronze, lake.silver, reload=reload))
    silver.register_silver(spark, lake)


def build(spark: SparkSession, lake: Lake) -> None:
    """Rebuild all marts from the silver table."""
    silver.register_silver(spark, lake)
    gold.build_marts(spark, lake)


def refresh(spark: SparkSession, lake: Lake, period: Period) -> None:
    """Rebuild one month of all marts."""
    _register_tables(spark, lake)
    gold.refresh_period(spark, lake, period)


def check(spark: SparkSession, lake: Lake) -> bool:
    """Run the data tests on the staged trips and the marts."""
    _register_tables(spark, lake)
    return _show(gold.run_data_tests(spark, lake)).filter(~F.col("passed")).isEmpty()


def violations(spark: SparkSession, lake: Lake, output: str | None) -> None:
    """List the rows that fail a data test."""
    _register_tables(spark, lake)
    _write_or_show(gold.list_violations(spark, lake), output)


def validate(spark: SparkSession, lake: Lake, period: Period) -> bool:
    """Check that the demand mart accounts for all of a month's staged trips."""
    _register_tables(spark, lake)
    return _show(gold.validate(spark, lake, [period])).first().is_valid


def freshness(spark: SparkSession, lake: Lake, as_of: datetime) -> bool:
    """Check the age of the silver table's latest pickup."""
    trips = silver.trips_table(spark, lake.silver).read()
    return (
        _show(storage.materialize(source_freshness(trips, [as_of]))).first().status
        != "error"
    )


def daily(
    spark: SparkSession, lake: Lake, source: str, period: Period, incremental: bool
) -> bool:
    """Run the full pipeline for a month, from feed files to tested and validated marts."""
    feeds = bronze.read_monthly_files(spark, source, period)
    return (
        _show(run_period(spark, lake, period, feeds, incremental=incremental))
        .first()
        .succeeded
    )


def report(
    spark: SparkSession,
    lake: Lake,
    report_name: str,
    period: Period,
    output: str | None,
) -> None:
    """Run a saved report and print or write the result."""
    _register_tables(spark, lake)
    saved_report = REPORTS[report_name]
    _write_or_show(
        saved_report.run(spark.table(lake.table(saved_report.mart)), period), output
    )


def sql(spark: SparkSession, lake: Lake, statement: str, output: str | None) -> None:
    """Run a SQL query on `trips`, `staged_trips` and the marts."""
    _register_tables(spark, lake)
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(lake.database)
    try:
        _write_or_show(spark.sql(statement), output)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def export(spark: SparkSession, lake: Lake, period: Period) -> None:
    """Write all saved reports as CSV into the lake's results folder."""
    _register_tables(spark, lake)
    _show(export_reports(spark, lake.database, period, lake.results))


def quarantine(spark: SparkSession, lake: Lake, period: Period) -> None:
    """Quarantine a month's bronze rows that violate a cleaning rule, and count them by reason."""
    feeds = {
        partition.feed: bronze.read_bronze_partition(spark, lake.bronze, partition)
        for partition in bronze.list_bronze_partitions(spark, lake.bronze, period)
        if partition.feed in METERED_FEEDS
    }
    if not feeds:
        raise FileNotFoundError(f"no metered feed has landed for {period}")
    rejected = quarantine_rejected(spark, feeds, lake.rejected)
    _show(
        rejected.groupBy("taxi_type", "broken_rules").count().orderBy(F.desc("count"))
    )


def screen(spark: SparkSession, lake: Lake, period: Period) -> None:
    """Quarantine a month's bronze rows that probably duplicate trips in another silver month."""
    summaries.refresh_trip_filter(silver.trips_table(spark, lake.silver), lake.gold)
    partitions = bronze.list_bronze_partitions(spark, lake.bronze, period)
    normalized = silver.read_normalized(spark, lake.bronze, partitions)
    _show(
        quarantine_probable_duplicates(
            normalized,
            summaries.load_trip_filter(spark, lake.gold, without=period),
            lake.resent,
        )
    )


def merge_late(spark: SparkSession, lake: Lake, period: Period) -> None:
    """Upsert late-arriving trips from a bronze month into their pickup months in silver."""
    partitions = bronze.list_bronze_partitions(spark, lake.bronze, period)
    normalized = silver.read_normalized(spark, lake.bronze, partitions)
    trips = silver.trips_table(spark, lake.silver)
    _show(
        corrections.merge_late_trips(
            trips, normalized, zones.read_zones(spark, lake.bronze)
        )
    )
    silver.register_silver(spark, lake)


def relabel(spark: SparkSession, lake: Lake) -> None:
    """Update the zone names of stored trips from the current zone lookup."""
    trips = silver.trips_table(spark, lake.silver)
    _show(corrections.relabel_zones(trips, zones.read_zones(spark, lake.bronze)))


def compact(spark: SparkSession, lake: Lake, period: Period) -> None:
    """Compact the small files left in a silver month by streams and late-arriving trips."""
    _show(maintenance.compact(spark, lake.silver, [period]))


def repair(
    spark: SparkSession, lake: Lake, period: Period, through: Period | None
) -> None:
    """Apply the current rules to stored months, and count the removed rows by reason."""
    periods = period.through(through or period)
    current_zones = zones.read_zones(spark, lake.bronze)
    maintenance.repair(spark, lake.silver, periods, current_zones, lake.removed)
    _show(
        maintenance.removed_trips(spark, lake.removed)
        .read(periods)
        .groupBy("reason")
        .count()
    )


def query(
    spark: SparkSession,
    query_name: str,
    tables: str,
    for_period: Period | None,
    output: str | None,
) -> None:
    """Run a named query on a folder of tables."""
    query_fn = QUERIES[query_name]
    if for_period and "period" not in inspect.signature(query_fn).parameters:
        raise ValueError(f"{query_name} does not take a period")
    _write_or_show(
        query_fn(spark, tables, **({"period": for_period} if for_period else {})),
        output,
    )


def stream(
    spark: SparkSession, stream_name: str, tables: str, state: str, interval: str | None
) -> None:
    """Run a streaming query on a folder of tables, resuming from its checkpoint."""
    _show(QUERIES[stream_name](spark, tables, Runner(state, interval)))


COMMANDS = (
    publish_zones,
    daily,
    land,
    load,
    backfill,
    build,
    refresh,
    check,
    violations,
    validate,
    freshness,
    report,
    sql,
    export,
    quarantine,
    screen,
    merge_late,
    relabel,
    compact,
    repair,
    query,
    stream,
)
