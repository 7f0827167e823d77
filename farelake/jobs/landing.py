"""Ingest monthly feed files into the bronze layer without transformation."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import create_literal_df
from farelake.operators.freshness import with_landing_status
from farelake.periods import PERIOD_COLUMNS, Period
from farelake.schemas import FEED_PERIOD_COLUMNS, FEED_PERIOD_SCHEMA, FEEDS
from farelake.session import map_concurrently
from farelake.sources.bronze import (
    BronzePartition,
    count_partition_rows,
    write_bronze_partitions,
)

log = logging.getLogger(__name__)


def land_feeds(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    periods: Sequence[Period],
    bronze_path: str,
    expected: Sequence[str] = FEEDS,
) -> DataFrame:
    """Write each feed's rows for `periods` to bronze, and report each expected partition's status.

    Feeds are published late and at different times, so a missing feed is reported as "not_found"
    rather than raising an error. Any existing data in its partition is preserved.
    """

    def land_feed(feed: str) -> set[BronzePartition]:
        return write_bronze_partitions(feeds[feed], feed, periods, bronze_path)

    landed_partitions = set().union(*map_concurrently(spark, land_feed, feeds))
    expected_partitions = {
        BronzePartition(period, feed) for period in periods for feed in expected
    }
    for partition in sorted(expected_partitions - landed_partitions):
        log.warning("no %s file for %s", partition.feed, partition.period)

    report = create_literal_df(
        spark,
        [(*partition.period, partition.feed) for partition in expected_partitions],
        FEED_PERIOD_SCHEMA,
    )
    report = report.join(
        count_partition_rows(spark, bronze_path, landed_partitions),
        list(FEED_PERIOD_COLUMNS),
        "left",
    ).fillna(0)
    return with_landing_status(report, F.col("row_count") > 0, PERIOD_COLUMNS).select(
        *FEED_PERIOD_COLUMNS,
        "status",
        "row_count",
        "period_success",
        "period_not_found"
    )
