"""Maintain mergeable summaries, so that queries over the full history need not rescan it."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from farelake.operators.sketches import KeyFilter, route_sketches
from farelake.periods import PERIOD_COLUMNS, Period
from farelake.schemas import BIGINT, STRING, TRIP_KEY, schema_of
from farelake.sources import storage
from farelake.sources.partitioned import PartitionedTable

_TRIP_KEY = ("taxi_type", *TRIP_KEY)
_FILTER_WORDS = schema_of(
    year=STRING,
    month=STRING,
    day=DateType(),
    word_count=BIGINT,
    word=BIGINT,
    bits=BIGINT,
)


def update_route_sketches(trips: DataFrame, gold: str) -> DataFrame:
    """Write route sketches for the complete periods in `trips`; return those of all periods."""
    sketches_df = route_sketches(trips)
    table = PartitionedTable(
        trips.sparkSession, f"{gold}/route_sketches", sketches_df.schema, PERIOD_COLUMNS
    )
    table.store(table.gathered(sketches_df))
    return table.read()


def _trip_filter_table(spark: SparkSession, gold: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{gold}/trip_filter", _FILTER_WORDS, PERIOD_COLUMNS)


def _build_filter_words(trips: DataFrame) -> DataFrame:
    dated_df = trips.withColumn("day", F.to_date("pickup_datetime"))
    words_df = KeyFilter.of(dated_df, _TRIP_KEY, by=[*PERIOD_COLUMNS, "day"]).words
    return words_df.sortWithinPartitions(*PERIOD_COLUMNS, "day")


def update_trip_filter(trips: DataFrame, gold: str) -> None:
    """Write a Bloom filter per pickup day for the complete periods in `trips`, e.g. after a load."""
    _trip_filter_table(trips.sparkSession, gold).store(_build_filter_words(trips))


def refresh_trip_filter(trips: PartitionedTable, gold: str) -> set[Period]:
    """Incrementally refresh the stored filter from a silver table; return the changed periods.

    Only periods whose files were added, rewritten or removed are read. The file versions are
    saved last, so a failed refresh is retried by the next run.
    """
    spark = trips.spark
    filter_table = _trip_filter_table(trips.spark, gold)
    versions_path = f"{filter_table.path}.editions.json"
    saved_versions = set(
        map(tuple, json.loads(storage.read_text(spark, versions_path) or "[]"))
    )
    silver_periods = {
        partition[: len(PERIOD_COLUMNS)] for partition in trips.partitions()
    }
    current_versions = {
        (*period, storage.edition(spark, [trips.folder(period)]))
        for period in silver_periods
    }
    changed_periods = {
        Period(year, month) for year, month, _ in saved_versions ^ current_versions
    }
    if changed_periods:
        filter_table.replace(
            changed_periods, _build_filter_words(trips.read(changed_periods))
        )
        storage.write_text(spark, versions_path, json.dumps(sorted(current_versions)))
    return changed_periods


def load_trip_filter(
    spark: SparkSession, gold: str, without: Period | None = None
) -> KeyFilter:
    """Load the silver trip filter, keyed by pickup `day`, optionally excluding one period."""
    words_df = _trip_filter_table(spark, gold).read()
    return KeyFilter(
        _TRIP_KEY, words_df.filter(~without.matches()) if without else words_df
    )
