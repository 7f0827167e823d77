"""Build, test and validate the gold layer from the lake's registered silver table."""

import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import create_literal_df, union_all
from farelake.jobs.silver import SILVER_TABLE
from farelake.lake import Lake
from farelake.operators import data_tests
from farelake.operators.marts import DEMAND_MART, MARTS, build_all_marts, shared_totals
from farelake.operators.staging import STAGING_VIEW, staging_query
from farelake.periods import PERIOD_COLUMNS, Period, in_periods
from farelake.schemas import PERIOD_SCHEMA
from farelake.session import cached, map_concurrently
from farelake.sources import catalog, storage
from farelake.sources.partitioned import PartitionedTable
from farelake.sources.storage import Partition

log = logging.getLogger(__name__)


def publish_staging(spark: SparkSession, lake: Lake) -> DataFrame:
    """Publish the staged trips as a view over the silver table, and return the view."""
    query = staging_query(lake.table(SILVER_TABLE))
    spark.sql(f"CREATE OR REPLACE VIEW {lake.table(STAGING_VIEW)} AS {query}")
    return _staged(spark, lake)


def _staged(spark: SparkSession, lake: Lake) -> DataFrame:
    return spark.table(lake.table(STAGING_VIEW))


def _mart_table(lake: Lake, name: str, mart: DataFrame) -> PartitionedTable:
    return PartitionedTable(
        mart.sparkSession, f"{lake.gold}/{name}", mart.schema, PERIOD_COLUMNS
    )


def _replace(
    lake: Lake, staged: DataFrame, scope: Partition, names: Iterable[str]
) -> None:
    """Rebuild the `scope` period of the named marts from `staged`; an empty scope rebuilds all."""
    with cached(shared_totals(staged)) as totals:
        marts = build_all_marts(staged, totals)

        def publish_mart(name: str) -> None:
            table = _mart_table(lake, name, marts[name])
            table.replace([scope], table.gathered(marts[name]))
            catalog.register(table, lake.table(name))

        map_concurrently(staged.sparkSession, publish_mart, names)


def build_marts(
    spark: SparkSession, lake: Lake, names: Iterable[str] = tuple(MARTS)
) -> None:
    """Publish the staging view and rebuild marts from it, as tables partitioned by period.

    Silver is scanned twice. If a mart fails to rebuild, its table retains the previous data.
    """
    _replace(lake, publish_staging(spark, lake), (), names)


def register_marts(spark: SparkSession, lake: Lake) -> None:
    """Register the marts that already exist in storage as catalog tables."""
    staged = publish_staging(spark, lake)
    for name, build_mart in MARTS.items():
        table = _mart_table(lake, name, build_mart(staged))
        if storage.exists(spark, table.path):
            catalog.register(table, lake.table(name))


def refresh_period(spark: SparkSession, lake: Lake, period: Period) -> None:
    """Rebuild one period of every mart from silver without reading or writing other periods."""
    _replace(lake, publish_staging(spark, lake).filter(period.matches()), period, MARTS)


def _read_marts(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    return {name: spark.table(lake.table(name)) for name in MARTS}


def list_violations(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the rows of the staging view and marts that fail a data test."""
    return data_tests.find_all_violations(
        _staged(spark, lake), _read_marts(spark, lake)
    )


def run_data_tests(spark: SparkSession, lake: Lake) -> DataFrame:
    """Run all 27 tests on the staging view and marts; save, log and return the results."""
    staging_results = data_tests.check_staging(_staged(spark, lake))
    mart_results = data_tests.check_marts(_read_marts(spark, lake))
    results = mart_results.withColumnRenamed("mart", "table_name").unionByName(
        staging_results.withColumn("table_name", F.lit(STAGING_VIEW))
    )
    saved_results = storage.save(results.repartition(1), f"{lake.results}/data_tests")
    for failure in saved_results.filter(~F.col("passed")).collect():
        log.warning(
            "%(table_name)s.%(column_name)s fails its %(test_kind)s test in %(violations)d rows",
            failure.asDict(),
        )
    return saved_results


def full_refresh(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rebuild the whole gold layer and test it; return the test results."""
    build_marts(spark, lake)
    return run_data_tests(spark, lake)


def validate(spark: SparkSession, lake: Lake, periods: Sequence[Period]) -> DataFrame:
    """Reconcile the demand mart with the staged trips; save and return one row per period."""
    periods = sorted(set(periods))
    results = data_tests.validate_demand(
        spark.table(lake.table(DEMAND_MART)).filter(in_periods(periods)),
        _staged(spark, lake).filter(in_periods(periods)),
        create_literal_df(spark, periods, PERIOD_SCHEMA),
    )
    table = PartitionedTable(
        spark, f"{lake.results}/validation", results.schema, PERIOD_COLUMNS
    )
    table.store(results)
    return table.read(periods)


def mart_inventory(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the row count and total trips of each stored mart per period."""
    mart_rows = union_all(
        spark.table(lake.table(name)).select(
            F.lit(name).alias("mart"), *PERIOD_COLUMNS, "trip_count"
        )
        for name in MARTS
    )
    return mart_rows.groupBy("mart", *PERIOD_COLUMNS).agg(
        F.count("*").alias("row_count"), F.sum("trip_count").alias("total_trips")
    )
