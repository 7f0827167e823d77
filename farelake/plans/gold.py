"""Queries that stage trips and build, refresh, test and validate the marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs import gold, silver
from farelake.operators import data_tests, marts
from farelake.periods import Period, list_periods
from farelake.plans import inputs
from farelake.plans.inputs import LOAD_PERIOD, read_staged_history
from farelake.sources.storage import materialize


def _build_all_marts(staged_df: DataFrame) -> dict[str, DataFrame]:
    return marts.build_all_marts(staged_df, materialize(marts.shared_totals(staged_df)))


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read paid silver trips through the staging view, with analyst-facing column names."""
    return gold.publish_staging(
        spark, inputs.create_lake_with_external_history(spark, data_dir)
    )


def mart_zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the demand mart: trips, fares and speed per pickup zone, hour, weekday, feed and month."""
    return marts.zone_hourly_demand(read_staged_history(spark, data_dir))


def mart_fare_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fare mart: fares, tips and revenue per zone, feed, payment code, segment and month."""
    return marts.fare_analysis(read_staged_history(spark, data_dir))


def mart_payment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment mart: each payment method's trips, amounts and share per borough and month."""
    return marts.payment_trends(read_staged_history(spark, data_dir))


def mart_borough_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the flow mart: trips, fares and rush-hour share per borough pair, feed and month."""
    return marts.borough_comparison(read_staged_history(spark, data_dir))


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the stored demand mart."""
    lake = inputs.create_lake_with_external_history(spark, data_dir)
    gold.build_marts(spark, lake, [marts.DEMAND_MART])
    return marts.preview(spark.table(lake.table(marts.DEMAND_MART)), marts.DEMAND_KEY)


def gold_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and test all four mart tables, and report their row and trip counts per month."""
    lake = inputs.create_lake_with_external_history(spark, data_dir)
    gold.full_refresh(spark, lake)
    return gold.mart_inventory(spark, lake)


def gold_period_refresh(
    spark: SparkSession, data_dir: str, period: Period = LOAD_PERIOD
) -> DataFrame:
    """Reload one silver month and overwrite only that month in the stored marts."""
    lake = inputs.create_lake_with_history_copy(spark, data_dir)
    silver.register_silver(spark, lake)
    gold.build_marts(spark, lake)

    reloaded_trips = inputs.cleaned_period(spark, data_dir, period)
    silver.trips_table(spark, lake.silver).replace([period], reloaded_trips)
    silver.register_silver(spark, lake)
    gold.refresh_period(spark, lake, period)
    return gold.mart_inventory(spark, lake).withColumn("refreshed", period.matches())


def gold_validation(
    spark: SparkSession,
    data_dir: str,
    awaited: Sequence[Period] = (Period("2026", "03"),),
) -> DataFrame:
    """Validate the stored demand mart against staged trips for all stored and `awaited` periods."""
    lake = inputs.create_lake_with_external_history(spark, data_dir)
    gold.build_marts(spark, lake, [marts.DEMAND_MART])
    return gold.validate(
        spark, lake, [*list_periods(inputs.history(spark, data_dir)), *awaited]
    )


def staging_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 13 data tests on staged trips and report violations per test."""
    return data_tests.check_staging(read_staged_history(spark, data_dir)).drop(
        "rows_tested"
    )


def mart_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 14 data tests on the marts and report violations per test."""
    return data_tests.check_marts(
        _build_all_marts(read_staged_history(spark, data_dir))
    )


def data_test_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failing rows from all 27 data tests for root cause analysis."""
    staged_df = read_staged_history(spark, data_dir)
    return data_tests.find_all_violations(staged_df, _build_all_marts(staged_df))


def failing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged trips that break the minimum fare, duration or tip assertion."""
    return data_tests.failing_trips(read_staged_history(spark, data_dir))
