"""Queries that land, clean, register and correct trips."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.jobs import corrections, daily, maintenance, silver
from farelake.jobs.landing import land_feeds
from farelake.lake import Lake
from farelake.operators.cleaning import union_feeds
from farelake.operators.zones import with_ids_per_name
from farelake.periods import Period, list_periods
from farelake.plans import inputs
from farelake.plans.inputs import LOAD_PERIOD
from farelake.schemas import FEEDS, METERED_FEEDS
from farelake.session import run_concurrently
from farelake.sources.tables import SourceTables
from farelake.sources.zones import read_zones, write_zones

log = logging.getLogger(__name__)


def bronze_landing(
    spark: SparkSession,
    data_dir: str,
    awaited: Sequence[Period] = (Period("2026", "05"),),
) -> DataFrame:
    """Land all available and `awaited` periods of the three feeds and report which files arrived."""
    feeds = SourceTables(spark, data_dir).feeds(FEEDS)
    periods = [*list_periods(union_feeds(feeds)), *awaited]
    return land_feeds(spark, feeds, periods, inputs.create_empty_lake(spark).bronze)


def zone_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone file, read it back with typed columns, and count the IDs sharing each name."""
    bronze_path = inputs.create_empty_lake(spark).bronze
    write_zones(inputs.zones(spark, data_dir), bronze_path)
    return with_ids_per_name(read_zones(spark, bronze_path))


def _create_lake_with_bronze(tables: SourceTables, periods: Sequence[Period]) -> Lake:
    spark = tables.spark
    lake = inputs.create_empty_lake(tables.spark)
    run_concurrently(
        spark,
        lambda: land_feeds(
            spark, tables.feeds(), periods, lake.bronze, expected=METERED_FEEDS
        ),
        lambda: write_zones(tables.zones(), lake.bronze),
    )
    return lake


def silver_month_load(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Land and clean one month into a silver table and return the stored trips."""
    lake = _create_lake_with_bronze(SourceTables(spark, data_dir), [period])
    silver.load_month(spark, period, lake.bronze, lake.silver)
    return silver.trips_table(spark, lake.silver).read([period])


def silver_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every month into silver and report the number of rows read, kept and dropped."""
    tables = SourceTables(spark, data_dir)
    periods = list_periods(union_feeds(tables.feeds())) or [LOAD_PERIOD]
    lake = _create_lake_with_bronze(tables, periods)
    return silver.backfill(
        spark, periods[0], periods[-1], lake.bronze, lake.silver
    ).drop("status")


def silver_period_replace(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Overwrite one month in a copy of the history and report the resulting partition totals."""
    table = silver.trips_table(
        spark, inputs.create_lake_with_history_copy(spark, data_dir).silver
    )
    table.replace([period], inputs.cleaned_period(spark, data_dir, period))
    return silver.partition_totals(table.read())


def silver_catalog_register(
    spark: SparkSession, data_dir: str, new_year: str = "2026"
) -> DataFrame:
    """Register the history as a table without `new_year`, add that year, and list the partitions."""
    lake = inputs.create_empty_lake(spark)
    history = inputs.history(spark, data_dir)
    table = silver.trips_table(spark, lake.silver)
    table.store(history.filter(F.col("year") != new_year))
    silver.register_silver(spark, lake)
    table.store(history.filter(F.col("year") == new_year))
    partition_changes = silver.register_silver(spark, lake)
    return silver.partition_inventory(
        spark.table(lake.table(silver.SILVER_TABLE)), partition_changes.added
    )


def late_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving trips from later monthly files into a copy of the history."""
    table = silver.trips_table(
        spark, inputs.create_lake_with_history_copy(spark, data_dir).silver
    )
    raw_trips = inputs.raw_rows(spark, data_dir)
    zones = inputs.zones(spark, data_dir)
    return corrections.merge_late_trips(table, raw_trips, zones)


def zone_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the zone names in a copy of the history from the current zone dimension."""
    table = silver.trips_table(
        spark, inputs.create_lake_with_history_copy(spark, data_dir).silver
    )
    return corrections.relabel_zones(table, inputs.zones(spark, data_dir))


def silver_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply current rules to a copy of the history and provisional load; return the retained trips."""
    tables = SourceTables(spark, data_dir)
    lake = inputs.create_empty_lake(spark)
    stored_trips = tables.history().unionByName(tables.read("trip_provisional"))
    silver.trips_table(spark, lake.silver).store(stored_trips)
    return maintenance.repair(
        spark, lake.silver, list_periods(stored_trips), tables.zones(), lake.removed
    )


def daily_run(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Run one period end to end on a copy of the history; return no rows if bronze is stale."""
    tables = SourceTables(spark, data_dir)
    lake = inputs.create_lake_with_history_copy(spark, data_dir)
    write_zones(tables.zones(), lake.bronze)
    try:
        return daily.run_period(spark, lake, period, tables.feeds(FEEDS))
    except daily.BronzeNotFresh as exc:
        log.warning("the run was stopped: %s", exc)
        return daily.run_log_table(spark, lake).no_rows()
