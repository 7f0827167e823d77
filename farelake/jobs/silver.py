"""Load one or more periods from bronze into the silver table, and register it in the catalog."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import create_empty_df, create_literal_df, union_all
from farelake.functions.money import exact_sum, exact_sum_or_zero
from farelake.lake import Lake
from farelake.operators.cleaning import (
    DEFAULT_LIMITS,
    ValidationLimits,
    clean,
    normalize,
)
from farelake.periods import PERIOD_COLUMNS, Period
from farelake.schemas import (
    BIGINT,
    DOUBLE,
    FEED_PERIOD_COLUMNS,
    FEED_PERIOD_SCHEMA,
    METERED_FEEDS,
    SILVER_TRIPS_SCHEMA,
    STRING,
    YELLOW_FEED_SCHEMA,
    schema_of,
)
from farelake.session import map_concurrently
from farelake.sources import catalog, storage
from farelake.sources.bronze import (
    BronzePartition,
    list_bronze_partitions,
    read_bronze_partition,
)
from farelake.sources.partitioned import PartitionedTable
from farelake.sources.storage import Partition
from farelake.sources.zones import read_zones

log = logging.getLogger(__name__)

SILVER_TABLE = "trips"

LOAD_LOG_SCHEMA = schema_of(
    year=STRING,
    month=STRING,
    taxi_type=STRING,
    raw_rows=BIGINT,
    silver_rows=BIGINT,
    dropped_rows=BIGINT,
    total_fare=DOUBLE,
    total_tips=DOUBLE,
    status=STRING,
    edition=STRING,
)


def trips_table(spark: SparkSession, silver: str) -> PartitionedTable:
    """Return the silver table of cleaned trips, partitioned by year, month and taxi_type."""
    return PartitionedTable(
        spark, f"{silver}/{SILVER_TABLE}", SILVER_TRIPS_SCHEMA, FEED_PERIOD_COLUMNS
    )


def load_log_table(spark: SparkSession, silver: str) -> PartitionedTable:
    """Return the table that records the outcome of each period's latest load.

    A "loaded" period has one row per feed with the counts of rows read, kept and dropped, and the
    version (`edition`) of the bronze files that were read. Otherwise the status is "failed",
    "reloading" if a load has started to overwrite an earlier one, or "emptied" if no metered feed
    had landed, in which case `dropped_rows` counts the deleted silver rows.
    """
    return PartitionedTable(spark, f"{silver}/loads", LOAD_LOG_SCHEMA, PERIOD_COLUMNS)


def read_normalized(
    spark: SparkSession, bronze: str, slots: Iterable[BronzePartition]
) -> DataFrame:
    """Read the metered feeds' bronze partitions into one DataFrame with a normalized schema.

    Each partition is read with its own schema and cast before the union, because Parquet schema
    merging fails on a column that is an integer in one month and a double in the next.
    """

    def read_and_normalize(partition: BronzePartition) -> DataFrame:
        return normalize(
            {partition.feed: read_bronze_partition(spark, bronze, partition)}
        )

    metered_partitions = [
        partition for partition in slots if partition.feed in METERED_FEEDS
    ]
    if not metered_partitions:
        return normalize({"yellow": create_empty_df(spark, YELLOW_FEED_SCHEMA)})
    return union_all(map_concurrently(spark, read_and_normalize, metered_partitions))


def _account(raw_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    raw_counts_df = raw_df.groupBy(*FEED_PERIOD_COLUMNS).agg(
        F.count("*").alias("raw_rows")
    )
    silver_totals_df = silver_df.groupBy(*FEED_PERIOD_COLUMNS).agg(
        F.count("*").alias("silver_rows"),
        exact_sum_or_zero("fare_amount").alias("total_fare"),
        exact_sum_or_zero("tip_amount").alias("total_tips"),
    )
    totals = {
        name: F.coalesce(name, F.lit(0))
        for name in silver_totals_df.columns[len(FEED_PERIOD_COLUMNS) :]
    }
    metrics_df = raw_counts_df.join(
        silver_totals_df, list(FEED_PERIOD_COLUMNS), "left"
    ).withColumns(totals)
    dropped_count = F.col("raw_rows") - F.col("silver_rows")
    return metrics_df.withColumns(
        {"dropped_rows": dropped_count, "status": F.lit("loaded")}
    )


def _set_status(
    load_log: PartitionedTable, period: Period, status: str, **counts: int
) -> None:
    entry = period._asdict() | counts | {"status": status}
    load_log.store(
        create_literal_df(
            load_log.spark, [[*map(entry.get, LOAD_LOG_SCHEMA.names)]], LOAD_LOG_SCHEMA
        )
    )


def _get_bronze_version(spark: SparkSession, bronze: str, period: Period) -> str:
    return storage.edition(
        spark, (BronzePartition(period, feed).folder(bronze) for feed in METERED_FEEDS)
    )


def load_month(
    spark: SparkSession,
    period: Period,
    bronze: str,
    silver: str,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Overwrite one period of the silver table with its cleaned bronze rows; return its log rows.

    If the period has no bronze data at all, its silver rows are kept, as the raw files may just have
    been archived. If it has only the for-hire feed, they are deleted, with a warning and a log row.
    """
    trips = trips_table(spark, silver)
    load_log = load_log_table(spark, silver)
    partitions = list_bronze_partitions(spark, bronze, period)
    if not partitions:
        log.warning(
            "nothing has landed for %s; its silver rows are left as they are", period
        )
        return load_log.no_rows()

    if period in load_log.partitions():
        _set_status(load_log, period, "reloading")
    try:
        if any(partition.feed in METERED_FEEDS for partition in partitions):
            bronze_version = F.lit(_get_bronze_version(spark, bronze, period))
            raw_df = read_normalized(
                spark, bronze, list_bronze_partitions(spark, bronze, period)
            )
            trips.replace([period], clean(raw_df, read_zones(spark, bronze), limits))
            metrics_df = _account(raw_df, trips.read([period]))
            load_log.replace([period], metrics_df.withColumn("edition", bronze_version))
        else:
            deleted_count = trips.read([period]).count()
            log.warning(
                "no metered feed has landed for %s; its %d silver rows go",
                period,
                deleted_count,
            )
            trips.replace([period], trips.no_rows())
            _set_status(
                load_log,
                period,
                "emptied",
                raw_rows=0,
                silver_rows=0,
                dropped_rows=deleted_count,
            )
    except Exception:
        _set_status(load_log, period, "failed")
        raise

    metrics_df = load_log.read([period]).drop("edition")
    for feed_metrics in metrics_df.select(
        "taxi_type", "raw_rows", "silver_rows", "dropped_rows"
    ).collect():
        log.info("%s %s: %d rows read, %d kept, %d dropped", period, *feed_metrics)
    return metrics_df


def backfill(
    spark: SparkSession,
    first: Period,
    last: Period,
    bronze: str,
    silver: str,
    limits: ValidationLimits = DEFAULT_LIMITS,
    reload: bool = False,
) -> DataFrame:
    """Load every landed period from `first` to `last` concurrently; return their log rows.

    Each period reads only its own partitions and commits independently, so one failure does not
    block the others. Unless `reload` is set, a period is skipped if the log shows it as loaded
    from its current bronze files. A period with a late-arriving or redelivered feed is reloaded.
    """
    partitions = list_bronze_partitions(spark, bronze)
    landed_periods = {
        partition.period for partition in partitions if partition.feed in METERED_FEEDS
    }
    periods = sorted(period for period in landed_periods if first <= period <= last)
    load_log = load_log_table(spark, silver)
    loaded_df = load_log.read(() if reload else periods).filter("status = 'loaded'")
    loaded_versions = set(
        map(tuple, loaded_df.select(*PERIOD_COLUMNS, "edition").collect())
    )
    trips_table(spark, silver).recover()
    map_concurrently(
        spark,
        lambda period: load_month(spark, period, bronze, silver, limits),
        [
            month
            for month in periods
            if (*month, _get_bronze_version(spark, bronze, month))
            not in loaded_versions
        ],
    )
    return load_log.read(periods).drop("edition")


def register_silver(spark: SparkSession, lake: Lake) -> catalog.PartitionChanges:
    """Register the silver files as the lake's `trips` table, or add their new partitions to it."""
    catalog.create_database(spark, lake.database, lake.gold)
    return catalog.register(trips_table(spark, lake.silver), lake.table(SILVER_TABLE))


def partition_totals(trips: DataFrame) -> DataFrame:
    """Return the row count and total fare of each silver partition."""
    return trips.groupBy(*FEED_PERIOD_COLUMNS).agg(
        F.count("*").alias("row_count"), exact_sum("fare_amount").alias("total_fare")
    )


def partition_inventory(trips: DataFrame, new: Iterable[Partition]) -> DataFrame:
    """Return each silver partition's row count and pickup range, and whether it is in `new`."""
    new_partitions_df = create_literal_df(
        trips.sparkSession, new, FEED_PERIOD_SCHEMA
    ).withColumn("is_new", F.lit(True))
    stats_df = trips.groupBy(*FEED_PERIOD_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )
    return stats_df.join(new_partitions_df, list(FEED_PERIOD_COLUMNS), "left").fillna(
        False, "is_new"
    )
