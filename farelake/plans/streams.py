"""Queries that run a streaming job over all of a table's available files and return the result."""

from pyspark.sql import DataFrame, SparkSession

from farelake.jobs.silver import trips_table
from farelake.periods import PERIOD_COLUMNS
from farelake.schemas import TRIP_KEY
from farelake.sources.storage import create_scratch_folder
from farelake.sources.tables import SourceTables
from farelake.streaming import metrics, trips
from farelake.streaming.runner import Runner
from farelake.streaming.silver import silver_load


def _get_or_create_runner(spark: SparkSession, runner: Runner | None) -> Runner:
    return runner or Runner(create_scratch_folder(spark))


def stream_silver_load(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Incrementally load a silver table from the raw feeds, deduplicating across batches."""
    tables = SourceTables(spark, data_dir)
    runner = _get_or_create_runner(spark, runner)
    silver_table = trips_table(spark, runner.path("silver"))
    silver_df = silver_load(
        tables.feed_streams(), tables.zones(), silver_table, runner
    ).result()
    measures = (
        "trip_duration_mins",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    return silver_df.select(
        "taxi_type",
        *PERIOD_COLUMNS,
        *TRIP_KEY,
        "pickup_zone",
        "dropoff_zone",
        *measures
    )


def stream_zone_hourly_demand(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Count deduplicated pickups per location and hour from the streaming feeds."""
    feed_streams = SourceTables(spark, data_dir).feed_streams()
    return trips.zone_hourly_demand(
        feed_streams, _get_or_create_runner(spark, runner)
    ).result()


def stream_sliding_borough_demand(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Count trips per borough over a one-hour window that slides every 15 minutes."""
    trip_stream = SourceTables(spark, data_dir).stream("trip_history")
    return trips.sliding_borough_demand(
        trip_stream, _get_or_create_runner(spark, runner)
    ).result()


def stream_payment_mart(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Maintain the payment mart incrementally, including payment shares."""
    trip_stream = SourceTables(spark, data_dir).stream("trip_history")
    return trips.payment_mart(
        trip_stream, _get_or_create_runner(spark, runner)
    ).result()


def stream_quality_counts(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Count data quality rule violations per vendor and month in the yellow feed stream."""
    trip_stream = SourceTables(spark, data_dir).stream("yellow_tripdata")
    return trips.quality_counts(
        trip_stream, "yellow", _get_or_create_runner(spark, runner)
    ).result()


def stream_fare_alerts(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Alert on incoming yellow trips with fares far above their location's historical baseline."""
    tables = SourceTables(spark, data_dir)
    runner = _get_or_create_runner(spark, runner)
    trip_stream = tables.stream("yellow_tripdata")
    return trips.fare_alerts(trip_stream, "yellow", tables.history(), runner).result()


def stream_fare_reversals(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Match yellow fare reversals to their original charges, regardless of arrival order."""
    trip_stream = SourceTables(spark, data_dir).stream("yellow_tripdata")
    return trips.fare_reversals(
        trip_stream, "yellow", _get_or_create_runner(spark, runner)
    ).result()


def stream_metric_rollup(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Roll up streaming samples into five-minute series, excluding those over an hour late."""
    samples = SourceTables(spark, data_dir).stream("metric_samples")
    return metrics.metric_rollup(samples, _get_or_create_runner(spark, runner)).result()


def stream_metric_alarms(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Track each alarm's current state and breach count from the metric stream."""
    tables = SourceTables(spark, data_dir)
    samples = tables.stream("metric_samples")
    rules = tables.read("alarm_rules")
    return metrics.alarm_board(
        samples, rules, _get_or_create_runner(spark, runner)
    ).result()


def stream_error_bursts(
    spark: SparkSession, data_dir: str, runner: Runner | None = None
) -> DataFrame:
    """Sessionize streaming ingest errors and failed tasks into incidents with a 30-minute gap."""
    samples = SourceTables(spark, data_dir).stream("metric_samples")
    return metrics.error_bursts(samples, _get_or_create_runner(spark, runner)).result()
