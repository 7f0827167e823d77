"""The five saved reports. Each reads a single mart rather than trip-level data.

Reports that roll up a mart sum its counts and totals but take an unweighted mean of its rounded
means, so rows count equally regardless of trip volume. See `fares.revenue_rollup` for per-trip means.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import is_finite, nulls_last
from farelake.functions.measures import (
    group_total,
    row_number_in_group,
    population_stddev,
)
from farelake.functions.money import (
    exact_mean,
    exact_sum,
    to_hundredths,
    rounded_mean,
    rounded_percent,
    rounded_quotient,
    rounded_sum,
)
from farelake.functions.trips import CARD, PAYMENT_LABELS, paid_by_card_or_cash
from farelake.operators import marts
from farelake.periods import PERIOD_COLUMNS, Period

# Display labels used in report output.
RUSH_HOUR = "Rush Hour"
RUSH_HOUR_WITH_TIMES = "Rush Hour (7-9am, 5-7pm)"
OFF_PEAK = "Off-Peak"
HIGH_FARES = "HIGH — possible surge or long-distance zone"
LOW_FARES = "LOW — possible short-trip or flat-rate zone"
CROSS_BOROUGH = "Cross-Borough"
WITHIN_BOROUGH = "Within Borough"

# Cashless tiers keyed by the card share percentage that must be exceeded, and the fallback tier.
CASHLESS_TIERS = {70: "Predominantly Cashless", 50: "Majority Cashless"}
CASH_HEAVY = "Mixed / Cash Heavy"


def _total_trips() -> Column:
    return F.sum("trip_count").alias("total_trips")


def _time_segment(rush_hour_label: str) -> Column:
    return (
        F.when(F.col("is_rush_hour"), rush_hour_label)
        .otherwise(OFF_PEAK)
        .alias("time_segment")
    )


def peak_demand_zones(
    demand_mart: DataFrame, period: Period, top: int = 10
) -> DataFrame:
    """Rank the period's busiest zone-hours separately for rush hour and off-peak.

    A zone can appear more than once.
    """
    zone_hour_key = ("pickup_borough", "pickup_zone", "pickup_hour", "taxi_type")
    rank_order = [F.desc("total_trips"), *nulls_last(*zone_hour_key)]
    return (
        demand_mart.filter(period.matches())
        .groupBy("is_rush_hour", *zone_hour_key)
        .agg(
            _total_trips(),
            rounded_mean("avg_fare").alias("avg_fare"),
            rounded_sum("total_revenue").alias("total_revenue"),
        )
        .withColumn("rank", row_number_in_group(["is_rush_hour"], rank_order))
        .filter(F.col("rank") <= top)
        .orderBy(F.desc("is_rush_hour"), "rank")
        .limit(2 * top)
        .select(
            "rank",
            "pickup_borough",
            "pickup_zone",
            "taxi_type",
            _time_segment(RUSH_HOUR_WITH_TIMES),
            "total_trips",
            "avg_fare",
            "total_revenue",
        )
    )


def city_fare_stats(fare_mart: DataFrame) -> DataFrame:
    """Compute the `fare_anomaly_zones` baseline and the trip-weighted mean fare for each period."""
    return fare_mart.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("cell_count"),
        _total_trips(),
        exact_mean("avg_fare").alias("city_avg_fare"),
        population_stddev("avg_fare").alias("city_stddev_fare"),
        (exact_sum("total_fare_revenue") / F.sum("trip_count")).alias("trip_avg_fare"),
    )


def fare_anomaly_zones(
    fare_mart: DataFrame, period: Period, deviations: float = 2.0, top: int = 25
) -> DataFrame:
    """Return the top outlier zones whose mean fare has an absolute z-score above `deviations`.

    The citywide mean and standard deviation are taken over the mart's rows. They are derived from
    per-zone sums of whole cents, so the mart is scanned once and a zone exactly on the threshold is
    not flagged.
    """
    zone_key = ("pickup_borough", "pickup_zone", "taxi_type")
    fare_cents = to_hundredths("avg_fare")
    zone_stats = (
        fare_mart.filter(period.matches())
        .groupBy(*PERIOD_COLUMNS, *zone_key)
        .agg(
            rounded_mean("avg_fare").alias("zone_avg_fare"),
            _total_trips(),
            F.count("*").alias("cells"),
            F.sum(fare_cents).alias("cents"),
            F.sum(fare_cents * fare_cents).alias("squares"),
        )
    )
    row_count, sum_cents, sum_squares = (
        group_total(name, PERIOD_COLUMNS) for name in ("cells", "cents", "squares")
    )
    scaled_stddev = F.sqrt(
        F.greatest(row_count * sum_squares - sum_cents * sum_cents, F.lit(0.0))
    )
    scored_zones = zone_stats.withColumns(
        {
            "city_avg_fare": F.round(sum_cents / row_count) / 100,
            "z": F.try_divide(
                row_count * to_hundredths("zone_avg_fare") - sum_cents, scaled_stddev
            ),
        }
    )
    return (
        scored_zones.filter(is_finite("z") & (F.abs("z") > deviations))
        .select(
            *zone_key,
            "zone_avg_fare",
            "city_avg_fare",
            F.round("z", 2).alias("z_score"),
            "total_trips",
            F.when(F.col("z") > 0, HIGH_FARES)
            .otherwise(LOW_FARES)
            .alias("anomaly_flag"),
        )
        .orderBy(F.abs("z_score").desc(), *nulls_last(*zone_key))
        .limit(top)
    )


def borough_revenue_matrix(flow_mart: DataFrame, period: Period) -> DataFrame:
    """Return the period's borough flows and their share of the feed's trips, largest first."""
    trip_type = F.when(F.col("is_cross_borough"), CROSS_BOROUGH).otherwise(
        WITHIN_BOROUGH
    )
    trip_share = rounded_percent("trip_count", group_total("trip_count", ["taxi_type"]))
    return (
        flow_mart.filter(period.matches())
        .select(
            "pickup_borough",
            "dropoff_borough",
            "taxi_type",
            trip_type.alias("trip_type"),
            F.col("trip_count").alias("total_trips"),
            trip_share.alias("pct_of_all_trips"),
            "avg_fare",
            F.col("avg_distance").alias("avg_distance_miles"),
            F.col("avg_duration").alias("avg_duration_mins"),
            "avg_tip_pct",
            "total_revenue",
        )
        .orderBy(F.desc("total_trips"))
    )


def tip_behaviour(payment_mart: DataFrame, period: Period) -> DataFrame:
    """Report the period's card and cash tips by borough, feed and time segment, highest rate first.

    A `tip_index` of 100 equals the mean tip rate across segments with the same borough and feed.
    """
    peer_window = Window.partitionBy("taxi_type", "pickup_borough")
    tip_rate = to_hundredths("avg_tip_pct")
    tip_cents = to_hundredths("total_tips")
    tip_index = rounded_percent(
        tip_rate * F.count(tip_rate).over(peer_window),
        F.sum(tip_rate).over(peer_window),
        decimals=1,
    )
    return (
        payment_mart.filter(period.matches() & paid_by_card_or_cash())
        .withColumn(
            "pct_of_total_tips",
            rounded_percent(tip_cents, group_total(tip_cents, ["taxi_type"])),
        )
        .select(
            "payment_label",
            "pickup_borough",
            "taxi_type",
            _time_segment(RUSH_HOUR),
            F.col("trip_count").alias("total_trips"),
            "avg_tip_pct",
            tip_index.alias("tip_index"),
            "total_tips",
            "pct_of_total_tips",
        )
        .orderBy(F.desc_nulls_last("avg_tip_pct"))
    )


def payment_method_shift(payment_mart: DataFrame) -> DataFrame:
    """Compare card and cash payments by borough, feed and period.

    Unlike in the mart, shares are computed over card and cash trips only. Only card rows are
    assigned a cashless tier.
    """
    market_key = ("pickup_borough", "taxi_type", *PERIOD_COLUMNS)
    is_card = F.col("payment_label") == PAYMENT_LABELS[CARD]
    tier_cases = (
        F.when(is_card & (F.col("payment_share_pct") > threshold), tier)
        for threshold, tier in CASHLESS_TIERS.items()
    )
    payment_share = rounded_percent(
        "total_trips", group_total("total_trips", market_key)
    )
    return (
        payment_mart.filter(paid_by_card_or_cash())
        .groupBy("payment_label", *market_key)
        .agg(
            _total_trips(),
            rounded_mean("avg_tip_pct").alias("avg_tip_pct"),
            rounded_sum("total_fare").alias("total_fare"),
        )
        .select(
            "payment_label",
            *market_key,
            "total_trips",
            payment_share.alias("payment_share_pct"),
            "avg_tip_pct",
            rounded_quotient("total_fare", "total_trips").alias("revenue_per_trip"),
            "total_fare",
        )
        .withColumn("cashless_maturity", F.coalesce(*tier_cases, F.lit(CASH_HEAVY)))
        .orderBy(
            nulls_last("pickup_borough", "payment_label", *PERIOD_COLUMNS, "taxi_type")
        )
    )


class Report(NamedTuple):
    """A saved report's source mart and the function that runs it for a period."""

    mart: str
    run: Callable[[DataFrame, Period], DataFrame]


REPORTS = {
    "peak_demand_zones": Report(marts.DEMAND_MART, peak_demand_zones),
    "fare_anomaly_zones": Report(marts.FARE_MART, fare_anomaly_zones),
    "borough_revenue_matrix": Report(marts.FLOW_MART, borough_revenue_matrix),
    "tip_behaviour": Report(marts.PAYMENT_MART, tip_behaviour),
    "payment_method_shift": Report(
        marts.PAYMENT_MART, lambda mart, _: payment_method_shift(mart)
    ),
}
