"""Taxi demand by location and time.

Each analysis pre-aggregates trips by location and time bucket. Window functions then run over
those counts, so busy locations do not cause partition skew.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.measures import percent, row_number_in_group, sum_where
from farelake.functions.trips import WEEKDAY_NAMES
from farelake.functions.wallclock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    from_epoch_seconds,
    in_partition_period,
    window_number,
)
from farelake.operators.cleaning import union_feeds
from farelake.operators.zones import join_zone_attributes
from farelake.periods import PERIOD_COLUMNS
from farelake.schemas import FEED_PERIOD_COLUMNS, TRIP_KEY

_HOURS_PER_WEEK = 7 * 24


def count_trips(trips: DataFrame, *group_key: Column | str) -> DataFrame:
    """Return the `trip_count` for each group."""
    return trips.groupBy(*group_key).agg(F.count("*").alias("trip_count"))


def peak_zone_rank_movement(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank the top pickup locations per month, feed and time segment, with their previous rank.

    The previous rank comes from the most recent earlier month with trips for that feed and segment.
    """
    segment_key = ("taxi_type", "is_rush_hour")
    ranked = count_trips(
        trips, *segment_key, *PERIOD_COLUMNS, "pulocationid"
    ).withColumns(
        {
            "period_number": F.dense_rank().over(
                Window.partitionBy(*segment_key).orderBy(*PERIOD_COLUMNS)
            ),
            "zone_rank": row_number_in_group(
                [*segment_key, *PERIOD_COLUMNS], [F.desc("trip_count"), "pulocationid"]
            ),
        }
    )
    location_window = Window.partitionBy(*segment_key, "pulocationid").orderBy(
        "period_number"
    )
    previous_rank = F.max("zone_rank").over(location_window.rangeBetween(-1, -1))
    return (
        ranked.withColumn("previous_rank", previous_rank)
        .filter(F.col("zone_rank") <= top_n)
        .select(
            *segment_key,
            *PERIOD_COLUMNS,
            "zone_rank",
            "pulocationid",
            "trip_count",
            "previous_rank",
        )
        .withColumn("rank_gain", F.col("previous_rank") - F.col("zone_rank"))
    )


def weekday_hour_heatmap(trips: DataFrame) -> DataFrame:
    """Pivot each borough's pickups into a dense grid with a row per hour and a column per weekday."""
    counts = count_trips(
        trips,
        "pickup_borough",
        F.hour("pickup_datetime").alias("hour"),
        F.dayofweek("pickup_datetime").alias("weekday"),
    )

    def sum_hourly_trips(condition: Column) -> Column:
        is_same_hour = F.col("hour") == F.col("pickup_hour")
        return sum_where(is_same_hour & condition, "trip_count")

    weekday_columns = (
        sum_hourly_trips(F.col("weekday") == day_number).alias(f"{name}_trips")
        for day_number, name in enumerate(WEEKDAY_NAMES, start=1)
    )
    return (
        counts.withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .groupBy("pickup_borough", "pickup_hour")
        .agg(*weekday_columns, sum_hourly_trips(F.lit(True)).alias("total_trips"))
    )


def daily_demand_trend(trips: DataFrame) -> DataFrame:
    """Count daily pickups per location, with a 7-day mean, weekly change and month-to-date total.

    Window frames span calendar days, so days without trips count as 0 without gap filling.
    """
    daily_counts = count_trips(
        trips, "pulocationid", F.to_date("pickup_datetime").alias("pickup_date")
    )
    day_window = Window.partitionBy("pulocationid").orderBy(F.unix_date("pickup_date"))
    month_window = Window.partitionBy(
        "pulocationid", F.last_day("pickup_date")
    ).orderBy("pickup_date")
    total = F.sum("trip_count")
    week_ago_count = total.over(day_window.rangeBetween(-7, -7))
    return daily_counts.withColumns(
        {
            "avg_7d": total.over(day_window.rangeBetween(-6, 0)) / 7,
            "week_change_pct": percent(
                F.col("trip_count") - week_ago_count, week_ago_count
            ),
            "month_to_date": total.over(month_window),
        }
    )


def demand_spikes(
    trips: DataFrame, lookback_weeks: int = 4, threshold: float = 3.0
) -> DataFrame:
    """Detect hourly pickup spikes per location against the same hour in the prior `lookback_weeks`.

    The score is (actual - expected) / sqrt(expected + 1), roughly a Poisson z-score. The table's
    first `lookback_weeks` lack sufficient history and are excluded.
    """
    hourly_counts = count_trips(
        trips,
        "pulocationid",
        window_number("pickup_datetime", SECONDS_PER_HOUR).alias("hour"),
    )
    lookback_window = (
        Window.partitionBy("pulocationid", F.pmod("hour", F.lit(_HOURS_PER_WEEK)))
        .orderBy("hour")
        .rangeBetween(-lookback_weeks * _HOURS_PER_WEEK, -1)
    )
    first_day = trips.agg(
        window_number(F.min("pickup_datetime"), SECONDS_PER_DAY)
    ).scalar()
    expected = F.col("expected_trips")
    return (
        hourly_counts.withColumn(
            "expected_trips",
            F.coalesce(F.sum("trip_count").over(lookback_window), F.lit(0))
            / lookback_weeks,
        )
        .withColumn(
            "spike_score", (F.col("trip_count") - expected) / F.sqrt(expected + 1)
        )
        .filter(F.col("spike_score") > threshold)
        .filter(F.col("hour") >= first_day * 24 + lookback_weeks * _HOURS_PER_WEEK)
        .select(
            "pulocationid",
            from_epoch_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
            "trip_count",
            "expected_trips",
            "spike_score",
        )
    )


def feed_market_share(feeds: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Compute each raw feed's deduplicated trip count and share per month and pickup borough."""
    trips = (
        union_feeds(feeds, *TRIP_KEY)
        .filter(in_partition_period("pickup_datetime"))
        .distinct()
    )
    location_counts = count_trips(trips, *FEED_PERIOD_COLUMNS, "pulocationid")
    counts = {
        feed: sum_where(F.col("taxi_type") == feed, "trip_count") for feed in feeds
    }
    return (
        join_zone_attributes(
            location_counts, zones, "pulocationid", pickup_borough="borough"
        )
        .groupBy(*PERIOD_COLUMNS, "pickup_borough")
        .agg(
            *(count.alias(f"{feed}_trips") for feed, count in counts.items()),
            *(
                percent(counts[feed], F.sum("trip_count")).alias(f"{feed}_pct")
                for feed in feeds
            ),
        )
    )
