"""Incrementally load the silver table from streaming raw feeds."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import all_of, is_true
from farelake.functions.wallclock import format_day
from farelake.operators.cleaning import (
    DEDUP_KEY,
    DEFAULT_LIMITS,
    ValidationLimits,
    dedup_sort_key,
    deduplicate,
    enrich,
    filter_valid,
    normalize,
    rules,
)
from farelake.schemas import FEED_PERIOD_COLUMNS
from farelake.session import cached
from farelake.sources import storage
from farelake.sources.partitioned import PartitionedTable
from farelake.streaming.runner import Runner, RunningJob
from farelake.streaming.upsert import Ledger

# Cleaning rules that read only key columns, so all duplicates of a trip get the same result.
_TRIP_KEY_RULES = ("missing_field", "location", "period", "duration")


def _pickup_date_filter(days: Collection[date]) -> Column:
    """Build a pickup date predicate. Data skipping works on weekday, not on wall-clock time."""
    weekdays = sorted({day.isoweekday() % 7 + 1 for day in days})
    return F.col("pickup_day_of_week").isin(weekdays) & F.to_date(
        "pickup_datetime"
    ).isin([*days])


def _delete_superseded_trips(
    table: PartitionedTable, existing_df: DataFrame, incoming_df: DataFrame
) -> None:
    """Delete existing trips that have an incoming duplicate with a lower dedup sort key."""
    incoming_keys = incoming_df.select(*DEDUP_KEY, dedup_sort_key().alias("challenger"))
    superseded_df = existing_df.join(incoming_keys, list(DEDUP_KEY)).filter(
        F.col("challenger") < dedup_sort_key()
    )
    partitions = table.partitions_of(superseded_df)
    table.rewrite(
        partitions,
        table.read(partitions).join(superseded_df, list(DEDUP_KEY), "left_anti"),
    )


def _get_superseding_records(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return incoming records that are new or sort before every existing duplicate of their trip.

    Existing records are first filtered to the incoming keys, so a small batch avoids shuffling them.
    """
    key_cols = list(DEDUP_KEY)
    matched_df = existing_df.join(incoming_df.select(key_cols), key_cols, "left_semi")
    min_sort_keys = matched_df.groupBy(key_cols).agg(
        F.min(dedup_sort_key()).alias("rival")
    )
    return incoming_df.join(min_sort_keys, key_cols, "left").filter(
        ~is_true(F.col("rival") <= dedup_sort_key())
    )


def silver_load(
    feeds: Mapping[str, DataFrame],
    zones: DataFrame,
    table: PartitionedTable,
    runner: Runner,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> RunningJob:
    """Maintain the silver table so that it matches a batch load of all raw rows received so far.

    Deduplication checks the table itself for valid records and a separate ledger for invalid ones,
    which can still take precedence over a later duplicate. Each micro-batch looks up only its
    pickup dates, once. New trips are appended in pickup order. A partition is rewritten only when
    one of its trips is superseded by a duplicate with a lower dedup sort key.
    """
    conditions = rules(limits)
    key_cols = list(DEDUP_KEY)
    stream_df = normalize(feeds).filter(
        all_of(conditions[name] for name in _TRIP_KEY_RULES)
    )

    def filter_invalid(df: DataFrame) -> DataFrame:
        invalid_df = df.filter(~is_true(all_of(conditions.values())))
        return invalid_df.withColumn("day", format_day("pickup_datetime"))

    invalid_ledger = Ledger.like(filter_invalid(stream_df), runner.path("invalid"))

    def append_valid_trips(df: DataFrame) -> None:
        trips = enrich(filter_valid(df, limits), zones)
        table.append(
            trips.sortWithinPartitions(*FEED_PERIOD_COLUMNS, "pickup_datetime")
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.recover()
        if not batch_id and not table.partitions():
            append_valid_trips(deduplicate(batch_df))
            invalid_ledger.record(deduplicate(filter_invalid(batch_df)), batch_id)
            return
        with cached(deduplicate(batch_df)) as deduped_df:
            partition_dates = (
                deduped_df.select(*FEED_PERIOD_COLUMNS, F.to_date("pickup_datetime"))
                .distinct()
                .collect()
            )
            days = {row[-1] for row in partition_dates}
            candidates = table.read(row[:-1] for row in partition_dates).filter(
                _pickup_date_filter(days)
            )
            matched_df = candidates.join(
                deduped_df.select(key_cols), key_cols, "left_semi"
            ).select(stream_df.columns)
            existing_df = storage.save(matched_df, runner.path("rivals"))
            _delete_superseded_trips(table, existing_df, deduped_df)
            prior_invalid_df = invalid_ledger.record(
                filter_invalid(deduped_df), batch_id, {(str(day),) for day in days}
            )
            append_valid_trips(
                _get_superseding_records(
                    existing_df.union(prior_invalid_df.select(stream_df.columns)),
                    deduped_df,
                )
            )

    return RunningJob(
        (runner.on_batches("silver", stream_df, write_batch),), table.read
    )
