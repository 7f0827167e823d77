"""Data arrival and freshness checks. The reference time is always passed as an argument."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import explode_literal_rows
from farelake.functions.measures import group_total
from farelake.functions.wallclock import SECONDS_PER_HOUR, seconds_between, wall_time
from farelake.periods import PERIOD_COLUMNS, Period
from farelake.schemas import FEEDS, PERIOD_SCHEMA, STRING, schema_of

_PERIOD_PREFIX = r"^year=([^/]*)/month=([^/]*)/"
_EXPECTED_FILE_SCHEMA = schema_of(
    year=STRING, month=STRING, taxi_type=STRING, object_key=STRING
)


def _age_hours(timestamp_column: str, as_of: Column) -> Column:
    return seconds_between(timestamp_column, as_of) / SECONDS_PER_HOUR


def source_freshness(
    trips: DataFrame,
    as_of: Sequence[datetime],
    warn_hours: float = 25,
    error_hours: float = 48,
) -> DataFrame:
    """Classify the latest pickup's age at each `as_of` time as pass, warn or error (error if empty)."""
    age = F.col("age_hours")
    status = (
        F.when(age <= warn_hours, "pass")
        .when(age <= error_hours, "warn")
        .otherwise("error")
    )
    as_of_times = F.array(*map(wall_time, as_of)).cast("array<timestamp_ntz>")
    return (
        trips.agg(F.max("pickup_datetime").alias("latest_pickup"))
        .select(F.explode(as_of_times).alias("as_of"), "latest_pickup")
        .withColumn("age_hours", _age_hours("latest_pickup", F.col("as_of")))
        .withColumn("status", status)
    )


def bronze_freshness(
    objects: DataFrame,
    periods: Sequence[Period],
    as_of: datetime,
    stale_hours: float = 26,
) -> DataFrame:
    """Classify each period in each listed bucket as missing, stale or fresh by its latest object."""
    join_key = ["bucket_name", *PERIOD_COLUMNS]
    actual = objects.groupBy(
        "bucket_name",
        F.regexp_extract("object_key", _PERIOD_PREFIX, 1).alias("year"),
        F.regexp_extract("object_key", _PERIOD_PREFIX, 2).alias("month"),
    ).agg(
        F.count("*").alias("version_count"),
        F.max("last_modified").alias("newest_modified"),
    )
    expected = (
        objects.select("bucket_name")
        .distinct()
        .select("*", explode_literal_rows(periods, PERIOD_SCHEMA))
    )
    age = F.col("age_hours")
    status = (
        F.when(age.isNull(), "missing")
        .when(age > stale_hours, "stale")
        .otherwise("fresh")
    )
    return (
        expected.join(actual, join_key, "left")
        .fillna(0, ["version_count"])
        .withColumn("age_hours", _age_hours("newest_modified", wall_time(as_of)))
        .withColumn("status", status)
    )


def with_landing_status(
    feeds: DataFrame, has_arrived: Column, group_key: Sequence[str]
) -> DataFrame:
    """Add each feed's landing `status` and the counts of arrived and missing feeds in its group."""
    return feeds.withColumns(
        {
            "status": F.when(has_arrived, "success").otherwise("not_found"),
            "period_success": group_total(has_arrived.cast("int"), group_key).cast(
                "int"
            ),
            "period_not_found": group_total((~has_arrived).cast("int"), group_key).cast(
                "int"
            ),
        }
    )


def landing_manifest(
    objects: DataFrame, periods: Sequence[Period], feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Report the latest file version, if any, per bucket, period and feed from an object listing."""
    files = [
        (
            *period,
            feed,
            f"year={period.year}/month={period.month}/source={feed}/data.parquet",
        )
        for period in periods
        for feed in feeds
    ]
    actual = (
        objects.filter(F.col("object_key").isin([file[-1] for file in files]))
        .groupBy("bucket_name", "object_key")
        .agg(
            F.count("*").alias("version_count"),
            F.max(F.struct("last_modified", "version_id", "size_bytes")).alias(
                "current"
            ),
        )
    )
    expected = (
        objects.select("bucket_name")
        .distinct()
        .select("*", explode_literal_rows(files, _EXPECTED_FILE_SCHEMA))
    )
    manifest = expected.join(actual, ["bucket_name", "object_key"], "left").fillna(
        0, "version_count"
    )
    has_arrived = F.col("version_count") > 0
    return with_landing_status(
        manifest, has_arrived, ["bucket_name", *PERIOD_COLUMNS]
    ).select(
        "bucket_name",
        *PERIOD_COLUMNS,
        "taxi_type",
        "status",
        "version_count",
        "current.size_bytes",
        "current.last_modified",
        "period_success",
        "period_not_found",
    )
