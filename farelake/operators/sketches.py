"""Approximate aggregations with known error bounds, using mergeable sketches and sampling."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import all_not_null
from farelake.functions.money import to_hundredths
from farelake.periods import PERIOD_COLUMNS
from farelake.schemas import FEED_PERIOD_COLUMNS, ROUTE_KEY
from farelake.sources.storage import broadcast_if_small, materialize_with_metrics


def duration_quantiles(
    trips: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate duration percentiles per pickup location and rush-hour flag, within `rank_error`."""
    estimates = F.percentile_approx(
        "trip_duration_mins",
        [pct / 100 for pct in percentiles],
        math.ceil(1 / rank_error),
    )
    return (
        trips.filter(F.col("trip_duration_mins") > 0)
        .groupBy("pulocationid", "is_rush_hour")
        .agg(
            F.count("*").alias("trip_count"),
            *(
                estimates[i].alias(f"duration_p{pct}")
                for i, pct in enumerate(percentiles)
            ),
        )
    )


def route_sketches(trips: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of the routes for each borough and period.

    At the default precision, a sketch uses at most 16 KiB and has a standard error of 0.8%.
    """
    return trips.groupBy("pickup_borough", *PERIOD_COLUMNS).agg(
        F.count("*").alias("trip_count"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_KEY), precision).alias("routes"),
    )


def distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate each borough's per-period and cumulative distinct routes from `route_sketches`."""
    cumulative_sketch = F.hll_union_agg("routes").over(
        Window.partitionBy("pickup_borough").orderBy(*PERIOD_COLUMNS)
    )
    return sketches.select(
        "pickup_borough",
        *PERIOD_COLUMNS,
        "trip_count",
        F.hll_sketch_estimate("routes").alias("routes_in_period"),
        F.hll_sketch_estimate(cumulative_sketch).alias("routes_to_date"),
    )


def heavy_routes(
    df: DataFrame, share: float = 0.001, num_merge_groups: int = 256
) -> DataFrame:
    """Find heavy hitters: all routes with at least `share` of the rows, and none below `share` / 2.

    Each map task builds one frequent-items sketch, whose size depends only on `share`. A sketch
    tracking k items has a count error below 3.5 / k of the rows, here below `share` / 4.
    Sketches are merged in two stages so that no single task reads the output of every map task.
    """
    max_items_tracked = F.lit(math.ceil(14 / share))
    top_k = F.lit(math.ceil(2 / share))
    route = F.concat_ws(">", *ROUTE_KEY)
    partial_sketches = (
        df.filter(all_not_null(ROUTE_KEY))
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(num_merge_groups)))
        .agg(
            F.call_function("approx_top_k_accumulate", route, max_items_tracked).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    # Group by a constant: in a global aggregation, a task with no sketches fails on its empty result.
    top_routes = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("routes"),
        F.sum("rows").alias("total_trips"),
    )
    route_counts = top_routes.select(F.inline("routes"), "total_trips")
    location_ids = F.split("item", ">")
    return route_counts.filter(
        F.col("count") >= 0.75 * share * F.col("total_trips")
    ).select(
        *(
            location_ids[index].cast("bigint").alias(name)
            for index, name in enumerate(ROUTE_KEY)
        ),
        F.col("count").alias("estimated_trips"),
        "total_trips",
    )


@dataclass(frozen=True)
class KeyFilter:
    """Blocked Bloom filters (Putze et al., 2007), one per group, stored as a table of 64-bit words.

    Each key sets six bits in one word. Three keys per word gives 21 bits per key and a false
    positive rate of about 1 in 500. As a table, the filter can scale beyond one machine and be
    partitioned. `words` holds the grouping columns, the group's `word_count`, `word` and `bits`.
    """

    key: tuple[str, ...]
    words: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key_columns: Sequence[str],
        by: Sequence[str],
        keys_per_word: int = 3,
    ) -> "KeyFilter":
        """Build a Bloom filter on `key_columns` for each `by` group."""
        word_count = F.expr(f"count(*) DIV {keys_per_word:d} + 1").alias("word_count")
        with_word_count = df.join(df.groupBy(*by).agg(word_count), list(by))
        word_index, bitmask = cls._place(F.xxhash64(*key_columns))
        grouped = with_word_count.groupBy(*by, "word_count", word_index.alias("word"))
        return cls(tuple(key_columns), grouped.agg(F.bit_or(bitmask).alias("bits")))

    def screen(self, df: DataFrame, on: str) -> DataFrame:
        """Return the rows whose key is probably in a group with the same `on` value.

        There are no false negatives. Only the matching groups are read, and each distinct key is
        looked up once, as a 64-bit hash.
        """
        digest, (word_index, bitmask) = F.xxhash64(*self.key), self._place(
            F.col("digest")
        )
        group_values = [value for (value,) in df.select(on).distinct().collect()]
        words = self.words.filter(F.col(on).isin(group_values))
        filter_sizes, size_metrics = materialize_with_metrics(
            words.select(on, "word_count").distinct()
        )
        matches, match_metrics = materialize_with_metrics(
            df.select(on, digest.alias("digest"))
            .join(broadcast_if_small(filter_sizes, size_metrics["count"]), on)
            .distinct()
            .withColumn("word", word_index)
            .join(words, [on, "word_count", "word"])
            .filter(F.col("bits").bitwiseAND(bitmask) == bitmask)
            .select("digest")
        )
        matches = broadcast_if_small(matches, match_metrics["count"])
        return df.join(matches, digest == matches["digest"], "left_semi")

    @staticmethod
    def _place(digest: Column) -> tuple[Column, Column]:
        """Return the word index and bitmask for a key's digest."""
        one = F.lit(1).cast("bigint")
        bitmask = F.lit(0).cast("bigint")
        for offset in range(0, 36, 6):
            bit_index = (
                F.shiftright(F.xxhash64(digest), offset).bitwiseAND(63).cast("int")
            )
            bitmask = bitmask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
        return F.pmod(digest, "word_count"), bitmask


def repeatable_sample(
    df: DataFrame, sampling_interval: int, columns: Sequence[str]
) -> DataFrame:
    """Sample rows with probability 1 / `sampling_interval`, independent of order and partitioning.

    Returns the distinct values of `columns`, with the number of selected rows in `sampled`. Rows
    with equal values are interchangeable, so only a map-side count is needed. Each group is
    sampled systematically: every `sampling_interval`-th row, starting from a hash-based offset.
    """
    offset = F.pmod(F.xxhash64(*columns, "count"), F.lit(sampling_interval))
    sample_count = F.floor((F.col("count") + offset) / sampling_interval)
    return df.groupBy(*columns).count().select(*columns, sample_count.alias("sampled"))


def sampled_revenue_estimate(
    trips: DataFrame, sampling_interval: int = 10
) -> DataFrame:
    """Compute Horvitz-Thompson estimates of trips and fare revenue per feed and month."""
    sample = repeatable_sample(
        trips, sampling_interval, [*FEED_PERIOD_COLUMNS, "fare_amount"]
    )
    sample_count = F.col("sampled")
    cents = F.when(sample_count > 0, to_hundredths("fare_amount")).otherwise(0.0)
    variance = (
        sampling_interval
        * (sampling_interval - 1)
        * F.sum(sample_count * cents * cents)
    )
    return sample.groupBy(*FEED_PERIOD_COLUMNS).agg(
        F.sum(sample_count).alias("sample_rows"),
        (F.sum(sample_count) * sampling_interval).alias("estimated_trips"),
        (F.sum(sample_count * cents) * sampling_interval / 100).alias(
            "estimated_revenue"
        ),
        (F.sqrt(variance) / 100).alias("revenue_std_error"),
    )
