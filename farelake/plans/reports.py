"""Saved report queries. Mart and report share one plan, so the period filter is pushed down."""

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs.export import export_reports
from farelake.jobs.gold import build_marts
from farelake.operators import marts, reports
from farelake.periods import Period
from farelake.plans.inputs import (
    REPORT_PERIOD,
    create_lake_with_external_history,
    read_staged_history,
)


def peak_demand_zones(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return a month's ten busiest zone-hours for rush hour and off-peak."""
    demand = marts.zone_hourly_demand(read_staged_history(spark, data_dir))
    return reports.peak_demand_zones(demand, period)


def fare_anomaly_zones(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return up to 25 zones with a monthly mean fare over two standard deviations from the city's."""
    return reports.fare_anomaly_zones(
        marts.fare_analysis(read_staged_history(spark, data_dir)), period
    )


def city_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's citywide fare mean and spread, along with the trip-weighted mean."""
    return reports.city_fare_stats(
        marts.fare_analysis(read_staged_history(spark, data_dir))
    )


def borough_revenue_matrix(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Return a month's trip count, share and revenue by origin and destination borough."""
    flows = marts.borough_comparison(read_staged_history(spark, data_dir))
    return reports.borough_revenue_matrix(flows, period)


def tip_behaviour(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Summarize a month's tips by payment method (card or cash), borough and time of day."""
    return reports.tip_behaviour(
        marts.payment_trends(read_staged_history(spark, data_dir)), period
    )


def payment_method_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly card and cash shares per borough and feed, and assign a cashless tier."""
    return reports.payment_method_shift(
        marts.payment_trends(read_staged_history(spark, data_dir))
    )


def report_export(
    spark: SparkSession, data_dir: str, period: Period = REPORT_PERIOD
) -> DataFrame:
    """Export the five saved reports from materialized marts to CSV and summarize the output."""
    lake = create_lake_with_external_history(spark, data_dir)
    build_marts(spark, lake)
    return export_reports(spark, lake.database, period, lake.results)
