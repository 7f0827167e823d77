"""Streaming jobs that build metric rollups, the alarm board and incidents from metric samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.wallclock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    format_day,
    from_epoch_seconds,
    format_period,
    seconds_between,
    window_start,
)
from farelake.operators import monitoring
from farelake.operators.monitoring import ALARM, SERIES_KEY
from farelake.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, schema_of
from farelake.session import cached
from farelake.sources.partitioned import PartitionedTable
from farelake.streaming.runner import ROCKSDB_STATE_STORE_CONF, Runner, RunningJob
from farelake.streaming.upsert import RunningTotals, merge_partitions, upsert

_BREACHES_SCHEMA = schema_of(
    rule_name=STRING, resource_name=STRING, window_start=TIMESTAMP, period=STRING
)
_BREACH_COUNTS_SCHEMA = schema_of(
    rule_name=STRING,
    resource_name=STRING,
    period=STRING,
    breach_windows=BIGINT,
    last_breach=TIMESTAMP,
)
_BOARD_SCHEMA = schema_of(
    rule_name=STRING,
    resource_name=STRING,
    latest_window=TIMESTAMP,
    state=STRING,
    breach_windows=BIGINT,
    last_breach=TIMESTAMP,
)
_BURSTS_SCHEMA = schema_of(
    metric_name=STRING,
    resource_name=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    sample_count=BIGINT,
    error_total=DOUBLE,
    day=STRING,
)


def metric_rollup(
    samples: DataFrame,
    runner: Runner,
    window_seconds: int = 5 * SECONDS_PER_MINUTE,
    max_delay: int = SECONDS_PER_HOUR,
) -> RunningJob:
    """Aggregate each series into tumbling windows, stored in a table partitioned by day.

    Samples received more than `max_delay` seconds after their event time are counted as late,
    excluded from the statistics and appended to the "late_samples" table. Lateness depends only on
    the sample's own timestamps, so replaying the stream produces the same series.
    """
    is_late = seconds_between("sampled_at", "received_at") > max_delay
    samples = monitoring.drop_missing_values(samples).withColumn("is_late", is_late)
    on_time_value = F.when(~F.col("is_late"), F.col("metric_value"))

    def aggregate_windows(df: DataFrame) -> DataFrame:
        windows = df.groupBy(
            *SERIES_KEY,
            window_start("sampled_at", window_seconds).alias("window_start")
        )
        return windows.agg(
            F.count(on_time_value).alias("sample_count"),
            F.count_if("is_late").alias("late_count"),
            F.sum(on_time_value).alias("value_sum"),
            F.max(on_time_value).alias("value_max"),
        ).withColumn("period", format_day("window_start"))

    sum_aggs = dict.fromkeys(("sample_count", "late_count", "value_sum"), F.sum)
    series = RunningTotals.like(
        aggregate_windows(samples), runner.path("series"), value_max=F.max, **sum_aggs
    )
    query = runner.on_batches(
        "series",
        samples,
        lambda df, batch_id: series.add(aggregate_windows(df), batch_id),
    )
    late_job = runner.append("late_samples", samples.filter("is_late").drop("is_late"))
    mean = F.try_divide("value_sum", "sample_count")
    return RunningJob(
        (query, *late_job.queries), lambda: series.read().withColumn("value_mean", mean)
    )


def alarm_board(samples: DataFrame, rules: DataFrame, runner: Runner) -> RunningJob:
    """Maintain each alarm's latest window, state, breach count and last breach time.

    A late sample updates its window and can retract a breach, so breaching windows are stored by
    month. Each micro-batch recounts the affected months, and the board sums the monthly counts.
    """
    spark = samples.sparkSession
    breaches = PartitionedTable(
        spark, runner.path("breaches"), _BREACHES_SCHEMA, ("period",)
    )
    counts = PartitionedTable(
        spark, runner.path("breach_counts"), _BREACH_COUNTS_SCHEMA, ("period",)
    )
    board = PartitionedTable(spark, runner.path("board"), _BOARD_SCHEMA, ("rule_name",))

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            windows = batch_df.withColumn("period", format_period("window_start"))
            breaching_df = windows.filter(F.col("state") == "ALARM").select(
                _BREACHES_SCHEMA.names
            )
            upsert(breaches, windows, _BREACHES_SCHEMA.names, new=breaching_df)
            affected_months = breaches.partitions_of(windows)
            counts.replace(
                affected_months, _count_breaches(breaches.read(affected_months))
            )
            merge_partitions(
                board,
                windows,
                lambda existing_df: _update_alarm_board(
                    existing_df, windows, counts.read()
                ),
            )

    states = monitoring.metric_alarms(samples, rules).select(
        *ALARM, "window_start", "state"
    )
    return RunningJob(
        (runner.on_batches("board", states, write_batch, ROCKSDB_STATE_STORE_CONF),),
        board.read,
    )


def _count_breaches(breaches: DataFrame) -> DataFrame:
    return breaches.groupBy(*ALARM, "period").agg(
        F.count("*").alias("breach_windows"), F.max("window_start").alias("last_breach")
    )


def _update_alarm_board(
    board: DataFrame, windows: DataFrame, monthly_counts: DataFrame
) -> DataFrame:
    def select_candidates(df: DataFrame, start_col: str, is_revised: bool) -> DataFrame:
        sort_cols = (
            F.col(start_col).alias("latest_window"),
            F.lit(is_revised).alias("is_revised"),
        )
        return df.select(*ALARM, F.struct(*sort_cols, "state").alias("latest"))

    latest_states = (
        select_candidates(board, "latest_window", is_revised=False)
        .union(select_candidates(windows, "window_start", is_revised=True))
        .groupBy(*ALARM)
        .agg(F.max("latest").alias("latest"))
        .select(*ALARM, "latest.latest_window", "latest.state")
    )
    counts = monthly_counts.groupBy(*ALARM).agg(
        F.sum("breach_windows").alias("breach_windows"),
        F.max("last_breach").alias("last_breach"),
    )
    return latest_states.join(counts, list(ALARM), "left").fillna(0, "breach_windows")


def error_bursts(
    samples: DataFrame, runner: Runner, gap_seconds: int = 30 * SECONDS_PER_MINUTE
) -> RunningJob:
    """Sessionize errors into incidents, including open ones, split by gaps over `gap_seconds`.

    Session windows need a watermark to emit output, so the job aggregates into fixed time slots
    that late samples simply update. Each micro-batch re-sessionizes the slots of the affected days
    and series. The daily parts of an incident that spans midnight are merged at read time.
    """
    day = format_day(from_epoch_seconds(F.col("slot") * gap_seconds))
    slot_counts = monitoring.error_slots(samples, gap_seconds).withColumn("day", day)
    spark = samples.sparkSession
    key_cols = [*SERIES_KEY, "day"]
    slots = PartitionedTable(spark, runner.path("slots"), slot_counts.schema, ("day",))
    daily_bursts = PartitionedTable(
        spark, runner.path("bursts"), _BURSTS_SCHEMA, ("day",)
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            upsert(slots, batch_df, ("slot", *SERIES_KEY))
            changed_keys = batch_df.select(key_cols).distinct()
            affected_slots = slots.read(slots.partitions_of(batch_df)).join(
                changed_keys, key_cols, "left_semi"
            )
            upsert(
                daily_bursts,
                changed_keys,
                key_cols,
                new=monitoring.error_bursts(affected_slots, gap_seconds, key_cols),
            )

    query = runner.on_batches(
        "bursts", slot_counts, write_batch, ROCKSDB_STATE_STORE_CONF
    )
    return RunningJob(
        (query,), lambda: monitoring.error_bursts(daily_bursts.read(), gap_seconds)
    )
