"""Operational reports for the lake: storage usage, query costs and ingestion reliability."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.measures import percent, running_total, sum_where
from farelake.functions.wallclock import wall_time
from farelake.operators.monitoring import metric_value, drop_missing_values
from farelake.schemas import FEEDS

_FEED_FILE_PATTERN = rf"\Ayear=[0-9]{{4}}/month=(0[1-9]|1[0-2])/source=({'|'.join(FEEDS)})/data\.parquet\z"

GIBIBYTE = 1 << 30
TEBIBYTE = 1 << 40


def bronze_storage_audit(
    objects: DataFrame, as_of: datetime, archive_days: int = 90
) -> DataFrame:
    """Summarize total and reclaimable bytes per bucket from an object listing.

    `superseded_bytes` covers noncurrent object versions, `stray_bytes` covers keys that do not
    match the feed file pattern, and `archive_due_bytes` covers objects in standard storage that
    are older than `archive_days`. The three categories can overlap.
    """
    size = F.col("size_bytes")
    is_past_cutoff = F.col("last_modified") < wall_time(
        as_of - timedelta(days=archive_days)
    )
    object_stats = objects.groupBy("bucket_name", "object_key").agg(
        F.count("*").alias("versions"),
        F.sum(size).alias("bytes"),
        F.max_by(size, F.struct("last_modified", "version_id")).alias("current"),
        sum_where(is_past_cutoff & (F.col("storage_class") == "standard"), size).alias(
            "due"
        ),
    )
    return object_stats.groupBy("bucket_name").agg(
        F.count("*").alias("object_count"),
        F.sum("versions").alias("version_count"),
        F.sum("bytes").alias("total_bytes"),
        F.sum(F.col("bytes") - F.col("current")).alias("superseded_bytes"),
        sum_where(~F.col("object_key").rlike(_FEED_FILE_PATTERN), "bytes").alias(
            "stray_bytes"
        ),
        F.sum("due").alias("archive_due_bytes"),
    )


def _day() -> Column:
    return F.to_date("sampled_at").alias("day")


def query_scan_costs(
    samples: DataFrame, price_per_tebibyte: float = 5.0, scan_limit: int = GIBIBYTE
) -> DataFrame:
    """Aggregate query counts, queries at the scan limit and scan costs per query group and day."""
    bytes_scanned = F.col("metric_value")
    daily_costs = (
        drop_missing_values(samples)
        .filter(F.col("metric_name") == "query_bytes_scanned")
        .groupBy("resource_name", _day())
        .agg(
            F.count("*").alias("query_count"),
            F.count_if(bytes_scanned >= scan_limit).alias("queries_at_limit"),
            F.sum(bytes_scanned).alias("bytes_scanned"),
            (F.sum(bytes_scanned) * price_per_tebibyte / TEBIBYTE).alias("cost"),
        )
    )
    partition_columns = ["resource_name", F.last_day("day")]
    return daily_costs.withColumn(
        "cost_month_to_date", running_total("cost", partition_columns, ["day"])
    )


def ingest_reliability(samples: DataFrame) -> DataFrame:
    """Aggregate invocations, error rate and duration per ingest function and day."""
    invocation_metric = "ingest_invocations"
    error_metric = "ingest_errors"
    duration_metric = "ingest_duration_ms"
    return (
        drop_missing_values(samples)
        .filter(
            F.col("metric_name").isin(invocation_metric, error_metric, duration_metric)
        )
        .groupBy("resource_name", _day())
        .agg(
            F.coalesce(F.sum(metric_value(invocation_metric)), F.lit(0.0)).alias(
                "invocations"
            ),
            F.coalesce(F.sum(metric_value(error_metric)), F.lit(0.0)).alias("errors"),
            F.avg(metric_value(duration_metric)).alias("avg_duration_ms"),
            F.max(metric_value(duration_metric)).alias("max_duration_ms"),
        )
        .withColumn("error_pct", percent("errors", "invocations"))
    )
