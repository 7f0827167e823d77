"""The bronze layer: one partition of raw rows per period and feed, at year=Y/month=M/source=FEED.

Schemas differ between feeds and drift between months, so each partition is read separately.
"""

from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import create_empty_df
from farelake.functions.wallclock import from_epoch_seconds
from farelake.periods import PERIOD_COLUMNS, Period, in_periods
from farelake.schemas import BRONZE_OBJECTS_SCHEMA, FEEDS, STRING, schema_of
from farelake.sources import storage
from farelake.sources.partitioned import PartitionedTable

_PARTITION_COLUMNS = (*PERIOD_COLUMNS, "source")


class BronzePartition(NamedTuple):
    """Identifies the bronze partition for one period and feed."""

    period: Period
    feed: str

    def folder(self, bronze_path: str) -> str:
        """Return the partition's folder under `bronze_path`."""
        return storage.partition_folder(
            bronze_path, _PARTITION_COLUMNS, (*self.period, self.feed)
        )


def read_monthly_files(
    spark: SparkSession, folder: str, period: Period
) -> dict[str, DataFrame]:
    """Read each existing `<feed>_tripdata_YYYY-MM.parquet` in `folder`, adding period columns."""
    paths = {feed: f"{folder}/{feed}_tripdata_{period}.parquet" for feed in FEEDS}
    return {
        feed: period.stamp(spark.read.parquet(path))
        for feed, path in paths.items()
        if storage.exists(spark, path)
    }


def list_bronze_partitions(
    spark: SparkSession, bronze_path: str, period: Period | None = None
) -> list[BronzePartition]:
    """List existing partitions sorted by period and feed, optionally filtered to one period."""
    partition_values = storage.list_partitions(spark, bronze_path, _PARTITION_COLUMNS)
    partitions = (
        BronzePartition(Period(year, month), feed)
        for year, month, feed in partition_values
    )
    return sorted(
        partition for partition in partitions if period in (None, partition.period)
    )


def write_bronze_partitions(
    df: DataFrame, feed: str, periods: Collection[Period], bronze_path: str
) -> set[BronzePartition]:
    """Write a feed's rows for `periods` and return the partitions written.

    The write is a single pass with no shuffle, and only overwrites partitions that receive rows.
    The year and month columns become the partition folder names.
    """
    df = df.filter(in_periods(periods)).withColumn("source", F.lit(feed))
    table = PartitionedTable(
        df.sparkSession, bronze_path, df.schema, _PARTITION_COLUMNS
    )
    requested = {(*period, feed) for period in periods}
    unchanged = table.store(df, requested)
    written = (requested - unchanged) & table.partitions()
    return {BronzePartition(Period(year, month), feed) for year, month, _ in written}


def read_bronze_partition(
    spark: SparkSession, bronze_path: str, partition: BronzePartition
) -> DataFrame:
    """Read a partition with the schema inferred from its files, adding year and month columns."""
    return partition.period.stamp(spark.read.parquet(partition.folder(bronze_path)))


def count_partition_rows(
    spark: SparkSession, bronze_path: str, partitions: Iterable[BronzePartition]
) -> DataFrame:
    """Return the `row_count` of each given non-empty partition, using only Parquet footers."""
    table = PartitionedTable(
        spark,
        bronze_path,
        schema_of(**dict.fromkeys(_PARTITION_COLUMNS, STRING)),
        _PARTITION_COLUMNS,
    )
    df = table.read((*partition.period, partition.feed) for partition in partitions)
    counts = df.groupBy(*_PARTITION_COLUMNS).agg(F.count("*").alias("row_count"))
    return counts.withColumnRenamed("source", "taxi_type")


def list_objects(spark: SparkSession, bronze_path: str, period: Period) -> DataFrame:
    """Return an object listing of a period's files, with UTC timestamps. No file is opened."""
    folder = storage.partition_folder(bronze_path, _PARTITION_COLUMNS, period)
    if not storage.exists(spark, folder):
        return create_empty_df(spark, BRONZE_OBJECTS_SCHEMA)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    prefix = storage.qualify_path(spark, bronze_path).rstrip("/") + "/"
    return files.select(
        F.lit(bronze_path).alias("bucket_name"),
        F.substr("path", F.lit(len(prefix) + 1)).alias("object_key"),
        F.lit("current").alias("version_id"),
        F.col("length").alias("size_bytes"),
        from_epoch_seconds(F.unix_seconds("modificationTime")).alias("last_modified"),
        F.lit("standard").alias("storage_class"),
    )
