"""Streaming jobs that maintain tables derived from raw feeds and silver trips."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import all_not_null, any_of, is_finite
from farelake.functions.wallclock import (
    SECONDS_PER_HOUR,
    format_day,
    format_period,
    window_start,
)
from farelake.operators import marts
from farelake.operators.cleaning import (
    DEFAULT_LIMITS,
    ValidationLimits,
    broken_rules,
    normalize,
    rules,
)
from farelake.operators.demand import count_trips
from farelake.operators.fares import exceeds_threshold, fare_baselines, score_fares
from farelake.operators.staging import stage
from farelake.periods import PERIOD_COLUMNS
from farelake.schemas import ROUTE_KEY, TRIP_KEY
from farelake.session import cached
from farelake.sources import storage
from farelake.sources.partitioned import PartitionedTable
from farelake.streaming.runner import DEFAULT_STATE_STORE_CONF, Runner, RunningJob
from farelake.streaming.upsert import (
    Ledger,
    RunningTotals,
    materialize_aggregation,
    merge_partitions,
    get_new_records,
    upsert,
    exclude_matching_keys,
)


def zone_hourly_demand(
    feeds: Mapping[str, DataFrame],
    runner: Runner,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> RunningJob:
    """Count distinct trips per feed, pickup location and hour.

    A ledger records each micro-batch's trip keys for deduplication across batches. Only trips not
    seen in an earlier batch are added to the counts.
    """
    key_cols = (*TRIP_KEY, "taxi_type")
    is_valid = all_not_null(TRIP_KEY) & rules(limits)["location"]
    day = format_day("pickup_datetime").alias("day")
    stream_df = normalize(feeds).filter(is_valid).select(*key_cols, day)
    ledger = Ledger.like(stream_df, runner.path("trips"))

    def count_by_hour(trips: DataFrame) -> DataFrame:
        hour = window_start("pickup_datetime", SECONDS_PER_HOUR).alias("hour_start")
        counts = count_trips(trips, "taxi_type", "pulocationid", hour)
        return counts.withColumn("period", format_period("hour_start"))

    demand = RunningTotals.like(
        count_by_hour(stream_df), runner.path("demand"), trip_count=F.sum
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as trips:
            prior_trips = ledger.record(trips, batch_id)
            demand.add(
                count_by_hour(get_new_records(prior_trips, trips, key_cols)), batch_id
            )

    return RunningJob(
        (runner.on_batches("demand", stream_df, write_batch),), demand.read
    )


def sliding_borough_demand(
    trips: DataFrame,
    runner: Runner,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> RunningJob:
    """Maintain each borough's trip count and maximum fare over sliding windows of pickup time."""
    windows = (
        trips.groupBy(
            "pickup_borough",
            F.window("pickup_datetime", window_duration, slide_duration),
        )
        .agg(F.count("*").alias("trip_count"), F.max("fare_amount").alias("max_fare"))
        .select(
            "pickup_borough",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "trip_count",
            "max_fare",
        )
    )
    key_cols = ("window_start", "pickup_borough")
    return materialize_aggregation(
        runner, "windows", windows, key_cols, format_period("window_start")
    )


def payment_mart(trips: DataFrame, runner: Runner) -> RunningJob:
    """Maintain the payment mart over all silver trips received so far.

    A new trip changes the payment share of every row for its borough and month, so shares for the
    affected months are recomputed from stored counts without rereading earlier trips.
    """
    totals = marts.payment_totals(stage(trips))
    schema = totals.withColumn("payment_share_pct", F.lit(0.0)).schema
    table = PartitionedTable(
        trips.sparkSession, runner.path("mart"), schema, PERIOD_COLUMNS
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        def merge_totals(existing_df: DataFrame) -> DataFrame:
            unchanged_df = exclude_matching_keys(
                existing_df.drop("payment_share_pct"), batch_df, marts.PAYMENT_KEY
            )
            return marts.with_payment_shares(unchanged_df.unionByName(batch_df))

        merge_partitions(table, batch_df, merge_totals)

    return RunningJob(
        (runner.on_batches("mart", totals, write_batch, DEFAULT_STATE_STORE_CONF),),
        table.read,
    )


def quality_counts(
    raw_df: DataFrame,
    feed: str,
    runner: Runner,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> RunningJob:
    """Count a feed's violations of each cleaning rule, per period and meter vendor.

    Missing fields are not counted separately, as they also violate the rule that reads the field.
    """
    violations = broken_rules(limits)
    del violations["missing_field"]
    key_cols = (*PERIOD_COLUMNS, "vendorid")
    counts = (
        normalize({feed: raw_df}, "vendorid")
        .select(
            *key_cols,
            *(condition.alias(name) for name, condition in violations.items()),
        )
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(name).alias(f"bad_{name}") for name in violations),
            F.count_if(any_of(map(F.col, violations))).alias("bad_rows"),
        )
    )
    return materialize_aggregation(
        runner, "counts", counts, key_cols, F.col("year"), DEFAULT_STATE_STORE_CONF
    )


def fare_alerts(
    raw_df: DataFrame,
    feed: str,
    history: DataFrame,
    runner: Runner,
    z_threshold: float = 3.0,
    min_trips: int = 10,
) -> RunningJob:
    """Append an alert for each fare whose z-score for its pickup location exceeds `z_threshold`.

    Baselines are computed from `history` and saved on the first run, so restarts reuse them.
    """
    spark = raw_df.sparkSession
    key_cols = ["pulocationid"]
    baselines_path = runner.path("baselines")
    if not storage.is_committed(spark, baselines_path):
        positive_fares = history.filter(
            (F.col("fare_amount") > 0) & is_finite("fare_amount")
        )
        storage.save(
            fare_baselines(positive_fares, key_cols, min_trips), baselines_path
        )
    alerts = (
        score_fares(
            normalize({feed: raw_df}), spark.read.parquet(baselines_path), key_cols
        )
        .filter(exceeds_threshold(F.col("z_score"), z_threshold))
        .select(
            "pickup_datetime", *ROUTE_KEY, "fare_amount", "baseline_fare", "z_score"
        )
    )
    return runner.append("alerts", alerts)


def fare_reversals(raw_df: DataFrame, feed: str, runner: Runner) -> RunningJob:
    """Match a feed's negative fares to charges with the same trip key and amount.

    A ledger records charge and reversal counts per micro-batch. Each batch recomputes totals only
    for the affected trips and amounts. Both sides are aggregated under one key, which avoids the
    fan-out that duplicate rows would cause in a join.
    """
    fare = F.col("fare_amount")
    key_cols = [*TRIP_KEY, "fare_amount"]
    charges = F.col("charge_rows")
    reversals = F.col("reversal_rows")
    stream_df = normalize({feed: raw_df}).filter(
        all_not_null(TRIP_KEY) & is_finite(fare) & (fare != 0)
    )

    def count_fares(df: DataFrame) -> DataFrame:
        amount = F.abs(fare).alias("fare_amount")
        day = format_day("pickup_datetime").alias("day")
        return df.groupBy(*TRIP_KEY, amount, day).agg(
            F.count_if(fare > 0).alias("charge_rows"),
            F.count_if(fare < 0).alias("reversal_rows"),
        )

    def match_reversals(counts: DataFrame) -> DataFrame:
        return (
            counts.groupBy(*key_cols, "day")
            .agg(
                F.sum(charges).alias("charge_rows"),
                F.sum(reversals).alias("reversal_rows"),
            )
            .filter((charges > 0) & (reversals > 0))
            .withColumn("fully_reversed", reversals >= charges)
        )

    ledger = Ledger.like(count_fares(stream_df), runner.path("fares"))
    schema = match_reversals(count_fares(stream_df)).schema
    matches = PartitionedTable(
        raw_df.sparkSession, runner.path("reversals"), schema, ("day",)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(count_fares(batch_df)) as batch_counts:
            prior_counts = ledger.record(batch_counts, batch_id).join(
                batch_counts.select(key_cols), key_cols, "left_semi"
            )
            upsert(
                matches,
                match_reversals(
                    batch_counts.unionByName(prior_counts.distinct().drop("batch"))
                ),
                key_cols,
            )

    query = runner.on_batches("reversals", stream_df.select(key_cols), write_batch)
    return RunningJob((query,), lambda: matches.read().drop("day"))
