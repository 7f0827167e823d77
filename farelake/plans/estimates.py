"""Approximate queries with bounded error and bounded memory usage."""

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs import summaries
from farelake.jobs.quarantine import quarantine_probable_duplicates
from farelake.operators import sketches
from farelake.plans.inputs import (
    create_empty_lake,
    history,
    read_paid_history,
    raw_rows,
)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail trip durations per pickup location and rush-hour flag."""
    return sketches.duration_quantiles(history(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct routes per borough from stored sketches."""
    stored_sketches = summaries.update_route_sketches(
        history(spark, data_dir), create_empty_lake(spark).gold
    )
    return sketches.distinct_routes(stored_sketches)


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes that account for at least 0.1% of raw trips."""
    return sketches.heavy_routes(raw_rows(spark, data_dir))


def approx_resent_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and count raw rows that a Bloom filter flags as probably already in silver."""
    lake = create_empty_lake(spark)
    summaries.update_trip_filter(history(spark, data_dir), lake.gold)
    bloom_filter = summaries.load_trip_filter(spark, lake.gold)
    return quarantine_probable_duplicates(
        raw_rows(spark, data_dir), bloom_filter, lake.resent
    )


def sampled_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly trips and revenue, with a standard error, from a deterministic 10% sample."""
    return sketches.sampled_revenue_estimate(read_paid_history(spark, data_dir))
