"""Dashboard time series and threshold alarms for the metric samples emitted by the lake's jobs.

Windows are aligned to the Unix epoch and identified by index. Samples are aggregated into windows
first, so later steps scale with the time range rather than with a resource's sample volume.
"""

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import is_true
from farelake.functions.measures import running_total, sum_where
from farelake.functions.wallclock import (
    SECONDS_PER_DAY,
    EPOCH,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    from_epoch_seconds,
    seconds_between,
    window_number,
)

SERIES_KEY = ("metric_name", "resource_name")
ALARM = ("rule_name", "resource_name")

DASHBOARD_SECONDS = (5 * SECONDS_PER_MINUTE, SECONDS_PER_HOUR, SECONDS_PER_DAY)
ERROR_METRICS = ("ingest_errors", "etl_failed_tasks")
SLOW_RUN_MS = 45 * SECONDS_PER_MINUTE * 1000

# Explode long gaps in chunks of this many windows to avoid building a huge array in one row.
_WINDOWS_PER_CHUNK = 10_000


def drop_missing_values(samples: DataFrame) -> DataFrame:
    """Drop samples with a null `metric_value`."""
    return samples.filter(F.col("metric_value").isNotNull())


def metric_value(metric_name: str) -> Column:
    """Return the sample's value if it belongs to the given metric, otherwise null."""
    return F.when(F.col("metric_name") == metric_name, F.col("metric_value"))


def metric_rollup(
    samples: DataFrame, window_sizes: Sequence[int] = DASHBOARD_SECONDS
) -> DataFrame:
    """Compute the count, sum, max and mean of each series for each window size, in seconds.

    Samples are aggregated once into panes whose size is the GCD of the window sizes, and the panes
    are then rolled up into windows.
    """
    pane_seconds = math.gcd(*window_sizes)
    panes = (
        drop_missing_values(samples)
        .groupBy(
            *SERIES_KEY,
            (window_number("sampled_at", pane_seconds) * pane_seconds).alias("second"),
        )
        .agg(*_value_aggregates())
    )
    start_seconds = F.col("second") - F.pmod("second", "period_seconds")
    return (
        panes.withColumn("period_seconds", F.explode(F.lit(sorted(set(window_sizes)))))
        .groupBy(
            *SERIES_KEY,
            "period_seconds",
            from_epoch_seconds(start_seconds).alias("window_start"),
        )
        .agg(
            F.sum("sample_count").alias("sample_count"),
            F.sum("value_sum").alias("value_sum"),
            F.max("value_max").alias("value_max"),
        )
        .withColumn("value_mean", F.col("value_sum") / F.col("sample_count"))
    )


def _value_aggregates() -> list[Column]:
    return [
        F.count("metric_value").alias("sample_count"),
        F.sum("metric_value").alias("value_sum"),
        F.max("metric_value").alias("value_max"),
    ]


def alarm_state(is_breaching: Column) -> Column:
    """Return "ALARM" for a breaching window, otherwise "OK"."""
    return F.when(is_breaching, "ALARM").otherwise("OK")


def _evaluate_rules(
    samples: DataFrame, rules: DataFrame, window_index: Column
) -> DataFrame:
    """Return the rule settings, statistic and `breaches` flag for each alarm and window.

    Invalid rules are skipped. Spark auto-broadcasts the rules based on their file size.
    """
    statistics = {
        "sum": F.col("value_sum"),
        "max": F.col("value_max"),
        "mean": F.try_divide("value_sum", "sample_count"),
    }
    comparisons = {
        ">=": F.col("statistic_value") >= F.col("threshold"),
        "<": F.col("statistic_value") < F.col("threshold"),
    }

    def build_case_when(setting: str, cases: dict[str, Column]) -> Column:
        return F.coalesce(
            *(F.when(F.col(setting) == key, value) for key, value in cases.items())
        )

    valid_rules = rules.filter(
        F.col("statistic").isin(*statistics)
        & F.col("comparison").isin(*comparisons)
        & (F.col("period_seconds") > 0)
    )
    return (
        samples.join(valid_rules, "metric_name")
        .groupBy(*ALARM, "period_seconds", window_index.alias("window"))
        .agg(*_value_aggregates())
        .join(valid_rules, ["rule_name", "period_seconds"])
        .withColumn("statistic_value", build_case_when("statistic", statistics))
        .withColumn("breaches", build_case_when("comparison", comparisons))
    )


def _sample_window() -> Column:
    return window_number("sampled_at", F.col("period_seconds"))


def _window_start(window_index: Column) -> Column:
    return from_epoch_seconds(window_index * F.col("period_seconds"))


def _first_window_from(timestamp: datetime) -> Column:
    return F.ceil((timestamp - EPOCH).total_seconds() / F.col("period_seconds"))


def metric_alarms(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate each rule for every resource reporting its metric, in every window that has data."""
    return _evaluate_rules(
        drop_missing_values(samples), rules, _sample_window()
    ).select(
        *ALARM,
        _window_start(F.col("window")).alias("window_start"),
        "sample_count",
        "statistic_value",
        alarm_state(F.col("breaches")).alias("state"),
    )


def _build_window_ranges(
    samples: DataFrame, rules: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Split each alarm's timeline into inclusive window ranges from `first` to `last`.

    A range is either one window with data or an entire gap, so cost scales with the samples rather
    than the length of the timeline. Null and out-of-range samples are assigned to a sentinel window
    just before the timeline, where they only register their resource as monitored.
    """
    start_index = _first_window_from(start)
    end_index = _first_window_from(end)
    is_valid = F.col("metric_value").isNotNull() & _sample_window().between(
        start_index, end_index - 1
    )
    windows = _evaluate_rules(
        samples, rules, F.when(is_valid, _sample_window()).otherwise(start_index - 1)
    )

    window_spec = Window.partitionBy(*ALARM).orderBy("window")
    windows = windows.withColumns(
        {
            "is_first": F.lag("window").over(window_spec).isNull(),
            "next": F.coalesce(F.lead("window").over(window_spec), end_index),
        }
    )

    def build_range(first: Column, last: Column, has_data: bool) -> Column:
        is_breaching = F.col("breaches" if has_data else "missing_breaches").alias(
            "breaches"
        )
        bounds = (F.greatest(first, start_index).alias("first"), last.alias("last"))
        return F.struct(*bounds, F.lit(has_data).alias("has_data"), is_breaching)

    index = F.col("window")
    candidate_ranges = F.array(
        build_range(
            F.when(F.col("is_first"), start_index).otherwise(index),
            index - 1,
            has_data=False,
        ),
        build_range(index, index, has_data=True),
        build_range(index + 1, F.col("next") - 1, has_data=False),
    )
    ranges = windows.select(*ALARM, "period_seconds", F.inline(candidate_ranges))
    return ranges.filter(F.col("first") <= F.col("last"))


def alarm_timeline(
    samples: DataFrame, rules: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return each alarm's state for every window starting in [`start`, `end`).

    An empty window is in alarm if the rule treats missing data as breaching.
    """
    chunk_starts = F.sequence("first", "last", F.lit(_WINDOWS_PER_CHUNK))
    window_indices = F.sequence(
        "piece", F.least("last", F.col("piece") + (_WINDOWS_PER_CHUNK - 1))
    )
    return (
        _build_window_ranges(samples, rules, start, end)
        .withColumn("piece", F.explode(chunk_starts))
        .withColumn("window", F.explode(window_indices))
        .select(
            *ALARM,
            _window_start(F.col("window")).alias("window_start"),
            "has_data",
            alarm_state(F.col("breaches")).alias("state"),
        )
    )


def alarm_episodes(
    samples: DataFrame, rules: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return one alert row for each run of consecutive breaching windows in `alarm_timeline`."""
    window_count = F.col("last") - F.col("first") + 1
    # Gaps and islands: the window index minus the running breach count is constant within a run.
    episode_id = F.col("last") - running_total(window_count, ALARM, ["first"])
    return (
        _build_window_ranges(samples, rules, start, end)
        .filter("breaches")
        .withColumn("episode", episode_id)
        .groupBy(*ALARM, "period_seconds", "episode")
        .agg(
            _window_start(F.min("first")).alias("started_at"),
            _window_start(F.max("last") + 1).alias("ended_at"),
            F.sum(window_count).alias("window_count"),
            sum_where(~F.col("has_data"), window_count).alias("empty_windows"),
            (F.max("last") + 1 == _first_window_from(end)).alias("is_open"),
        )
        .drop("period_seconds", "episode")
    )


def error_slots(samples: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate error samples per series into tumbling windows too short to contain a session gap."""
    errors = samples.filter(
        F.col("metric_name").isin(*ERROR_METRICS) & (F.col("metric_value") >= 1)
    )
    return errors.groupBy(
        *SERIES_KEY, window_number("sampled_at", gap_seconds).alias("slot")
    ).agg(
        F.min("sampled_at").alias("first_at"),
        F.max("sampled_at").alias("last_at"),
        F.count("*").alias("sample_count"),
        F.sum("metric_value").alias("error_total"),
    )


def error_bursts(
    slots: DataFrame, gap_seconds: int, key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Sessionize `error_slots` or partial incidents, splitting on gaps longer than `gap_seconds`."""
    previous_end = F.lag("last_at").over(Window.partitionBy(*key).orderBy("first_at"))
    is_new_burst = is_true(seconds_between(previous_end, "first_at") > gap_seconds)
    return (
        slots.withColumn("opens", is_new_burst.cast("int"))
        .withColumn("burst", running_total("opens", key, ["first_at"]))
        .groupBy(*key, "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("sample_count").alias("sample_count"),
            F.sum("error_total").alias("error_total"),
        )
        .drop("burst")
    )


def etl_run_summary(
    samples: DataFrame, slow_threshold_ms: float = SLOW_RUN_MS
) -> DataFrame:
    """Summarize each cleaning run's time span, elapsed time and failed tasks, and flag slow runs."""
    elapsed_metric = "etl_elapsed_ms"
    failed_metric = "etl_failed_tasks"
    return (
        drop_missing_values(samples)
        .filter(
            F.col("metric_name").isin(elapsed_metric, failed_metric)
            & F.col("run_id").isNotNull()
        )
        .groupBy("resource_name", "run_id")
        .agg(
            F.min("sampled_at").alias("first_sample"),
            F.max("sampled_at").alias("last_sample"),
            F.max(metric_value(elapsed_metric)).alias("elapsed_ms"),
            F.coalesce(F.sum(metric_value(failed_metric)), F.lit(0.0)).alias(
                "failed_tasks"
            ),
        )
        .withColumn("is_slow", is_true(F.col("elapsed_ms") >= slow_threshold_ms))
    )
