"""Shared query inputs: source table readers and scratch lakes."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs.silver import SILVER_TABLE, trips_table
from farelake.lake import Lake
from farelake.operators.cleaning import clean, normalize
from farelake.operators.staging import paid_trips, stage
from farelake.periods import Period
from farelake.schemas import SILVER_TRIPS_SCHEMA
from farelake.sources import catalog
from farelake.sources.storage import create_scratch_folder
from farelake.sources.tables import SourceTables

# Default query periods: the last closed month and the month to load.
REPORT_PERIOD = Period("2026", "01")
LOAD_PERIOD = Period("2026", "02")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored silver trips."""
    return SourceTables(spark, data_dir).history()


def read_paid_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored silver trips with a positive fare and distance."""
    return paid_trips(history(spark, data_dir))


def read_staged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored silver trips and apply the staging transformation."""
    return stage(history(spark, data_dir))


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of the metered feeds, normalized but not cleaned."""
    return normalize(SourceTables(spark, data_dir).feeds())


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone dimension."""
    return SourceTables(spark, data_dir).zones()


def cleaned_period(spark: SparkSession, data_dir: str, period: Period) -> DataFrame:
    """Clean one period of the metered feeds into silver trips."""
    return clean(
        raw_rows(spark, data_dir).filter(period.matches()), zones(spark, data_dir)
    )


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty scratch lake with a unique database name."""
    return Lake(create_scratch_folder(spark), database=f"farelake_{uuid.uuid4().hex}")


def create_lake_with_history_copy(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake whose silver table is a writable, partitioned copy of the history."""
    lake = create_empty_lake(spark)
    trips_table(spark, lake.silver).store(history(spark, data_dir))
    return lake


def create_lake_with_external_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake with the history as an external silver table, for read-only jobs."""
    lake = create_empty_lake(spark)
    path = SourceTables(spark, data_dir).path("trip_history")
    catalog.create_database(spark, lake.database, lake.gold)
    catalog.create_table(spark, lake.table(SILVER_TABLE), path, SILVER_TRIPS_SCHEMA)
    return lake
