"""Quarantine rejected raw rows and probable duplicates for manual review."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import all_not_null
from farelake.operators.audits import rejected_rows
from farelake.operators.cleaning import DEFAULT_LIMITS, ValidationLimits, union_feeds
from farelake.operators.sketches import KeyFilter
from farelake.periods import PERIOD_COLUMNS
from farelake.schemas import FEED_PERIOD_COLUMNS, TRIP_KEY
from farelake.session import map_concurrently
from farelake.sources.partitioned import PartitionedTable
from farelake.sources.storage import materialize


def _write_quarantine(df: DataFrame, source_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the quarantine's period and feed partitions that occur in `source_df` with `df`.

    Returns the rows now stored in those partitions.
    """
    table = PartitionedTable(df.sparkSession, path, df.schema, FEED_PERIOD_COLUMNS)
    partitions = table.partitions_of(source_df)
    table.replace(partitions, df)
    return table.read(partitions)


def quarantine_rejected(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    path: str,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Quarantine raw rows that violate a cleaning rule, in their feed's schema plus the reasons.

    Returns the trip key and `broken_rules` of every quarantined row.
    """

    def quarantine_feed(feed: str) -> DataFrame:
        source_df = feeds[feed].withColumn("taxi_type", F.lit(feed))
        return _write_quarantine(
            rejected_rows(feeds[feed], feed, limits), source_df, path
        )

    return union_feeds(
        dict(zip(feeds, map_concurrently(spark, quarantine_feed, feeds))),
        *TRIP_KEY,
        "broken_rules"
    )


def quarantine_probable_duplicates(
    df: DataFrame, trip_filter: KeyFilter, path: str
) -> DataFrame:
    """Quarantine normalized rows that are probably already in silver; return counts per partition.

    `trip_filter` comes from `load_trip_filter`, so silver itself is not read. There are no false
    negatives, and the false positive rate is at most about 1 in 500. Most new rows are from days
    with no trips in silver, and skip the lookup entirely.
    """
    partition_cols = ["taxi_type", *PERIOD_COLUMNS]
    has_key = all_not_null(TRIP_KEY)
    counts_df = materialize(
        df.groupBy(partition_cols).agg(F.count_if(has_key).alias("row_count"))
    )
    dated_df = df.filter(has_key).withColumn("day", F.to_date("pickup_datetime"))
    flagged_df = _write_quarantine(
        trip_filter.screen(dated_df, on="day").drop("day"), counts_df, path
    )
    return (
        counts_df.filter(F.col("row_count") > 0)
        .join(
            flagged_df.groupBy(partition_cols).agg(F.count("*").alias("flagged_rows")),
            partition_cols,
            "left",
        )
        .fillna(0)
    )
