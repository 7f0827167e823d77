"""Scheduled pipeline that processes one period from raw feeds to validated marts."""

import logging
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.jobs import gold, silver
from farelake.jobs.landing import land_feeds
from farelake.lake import Lake
from farelake.operators.freshness import bronze_freshness
from farelake.periods import PERIOD_COLUMNS, Period
from farelake.schemas import BIGINT, BOOLEAN, INT, STRING, schema_of
from farelake.session import run_concurrently
from farelake.sources.bronze import list_objects
from farelake.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = schema_of(
    year=STRING,
    month=STRING,
    feeds_landed=INT,
    silver_rows=BIGINT,
    silver_rows_total=BIGINT,
    row_count=BIGINT,
    total_trips=BIGINT,
    failed_tests=INT,
    succeeded=BOOLEAN,
)


class BronzeNotFresh(RuntimeError):
    """Raised when a period's bronze files are missing or too old to process."""


def run_log_table(spark: SparkSession, lake: Lake) -> PartitionedTable:
    """Return the table that records the last completed run of each period."""
    return PartitionedTable(
        spark, f"{lake.results}/runs", RUN_LOG_SCHEMA, PERIOD_COLUMNS
    )


def require_fresh_bronze(
    spark: SparkSession, bronze: str, period: Period, now: datetime
) -> None:
    """Raise `BronzeNotFresh` unless the period has a recently written file. `now` is in UTC."""
    freshness = bronze_freshness(
        list_objects(spark, bronze, period), [period], now
    ).first()
    status = freshness.status if freshness else "missing"
    if status != "fresh":
        raise BronzeNotFresh(f"the bronze files of {period} are {status}")


def run_period(
    spark: SparkSession,
    lake: Lake,
    period: Period,
    feeds: Mapping[str, DataFrame],
    now: datetime | None = None,
    incremental: bool = False,
) -> DataFrame:
    """Run the pipeline for one period, from landing to validation; save and return the run summary.

    Every stage overwrites its previous output, so a failure at any stage can be recovered by
    rerunning. Failed data tests set `succeeded` to false without stopping the run. An `incremental`
    run rebuilds only this period of the marts, which is enough if no other silver period changed.
    """
    landing_report = land_feeds(spark, feeds, [period], lake.bronze)
    require_fresh_bronze(
        spark, lake.bronze, period, now or datetime.now(UTC).replace(tzinfo=None)
    )
    silver.load_month(spark, period, lake.bronze, lake.silver)
    silver.register_silver(spark, lake)
    if incremental:
        gold.refresh_period(spark, lake, period)
    else:
        gold.build_marts(spark, lake)
    test_results, validation = run_concurrently(
        spark,
        lambda: gold.run_data_tests(spark, lake),
        lambda: gold.validate(spark, lake, [period]),
    )

    def count_rows(df: DataFrame) -> Column:
        return df.agg(F.count("*")).scalar()

    trips = spark.table(lake.table(silver.SILVER_TABLE))
    run_summary = validation.withColumns(
        {
            "feeds_landed": count_rows(
                landing_report.filter(F.col("status") == "success")
            ).cast("int"),
            "silver_rows": count_rows(trips.filter(period.matches())),
            "silver_rows_total": count_rows(trips),
            "failed_tests": count_rows(test_results.filter(~F.col("passed"))).cast(
                "int"
            ),
        }
    )
    succeeded = (F.col("failed_tests") == 0) & F.col("total_trips").eqNullSafe(
        F.col("silver_rows")
    )
    run_log = run_log_table(spark, lake)
    run_log.store(run_summary.withColumn("succeeded", succeeded))
    log.info("the run of %s is complete", period)
    return run_log.read([period])
