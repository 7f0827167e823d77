"""The four gold marts, each built from a single aggregation of the staged trips.

The grouping keys are zones, hours, codes and months, so mart size does not grow with trip volume,
and map-side aggregation keeps the shuffle small even for skewed zones. Every key includes the
period and no measure spans periods, so refreshing one period is equivalent to a full rebuild.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import alias_columns, nulls_last
from farelake.functions.measures import group_total
from farelake.functions.money import (
    to_hundredths,
    round_to_integer,
    rounded_mean,
    rounded_percent,
    rounded_sum,
)
from farelake.functions.trips import payment_label, speed_mph
from farelake.periods import PERIOD_COLUMNS

DEMAND_MART = "mart_zone_hourly_demand"
FARE_MART = "mart_fare_analysis"
PAYMENT_MART = "mart_payment_trends"
FLOW_MART = "mart_borough_comparison"

DEMAND_KEY = (
    "pickup_borough",
    "pickup_zone",
    "pickup_location_id",
    "pickup_hour",
    "pickup_day_of_week",
    "is_weekend",
    "is_rush_hour",
    "taxi_type",
    *PERIOD_COLUMNS,
)
FARE_KEY = (
    "pickup_borough",
    "pickup_zone",
    "taxi_type",
    "payment_type",
    "is_rush_hour",
    "is_weekend",
    *PERIOD_COLUMNS,
)
PAYMENT_KEY = (
    "payment_type",
    "pickup_borough",
    "taxi_type",
    "is_rush_hour",
    *PERIOD_COLUMNS,
)
FLOW_KEY = ("pickup_borough", "dropoff_borough", "taxi_type", *PERIOD_COLUMNS)

# The coarsest grain from which the fare, payment and flow marts can all be rolled up.
_SHARED_KEY = tuple(dict.fromkeys(FARE_KEY + PAYMENT_KEY + FLOW_KEY))


def _aggregate_totals(staged: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Compute unrounded sums, counts and min/max fares by `key`. Spark prunes unused aggregates."""
    has_tip = F.col("tip_amount") > 0
    measures = {
        "fare": "fare_amount",
        "tip": "tip_amount",
        "billed": "total_amount",
        "tip_pct": "tip_pct",
        "tipped_pct": F.when(has_tip, F.col("tip_pct")),
        "miles": "trip_distance_miles",
        "minutes": "trip_duration_mins",
    }
    return staged.groupBy(*key).agg(
        F.count("*").alias("trip_count"),
        F.count_if(has_tip).alias("tipped_trips"),
        F.count_if("is_rush_hour").alias("rush_trips"),
        F.min("fare_amount").alias("min_fare"),
        F.max("fare_amount").alias("max_fare"),
        *(
            F.sum(to_hundredths(column)).alias(f"{name}_sum")
            for name, column in measures.items()
        ),
        *(F.count(column).alias(f"{name}_count") for name, column in measures.items()),
    )


def shared_totals(staged: DataFrame) -> DataFrame:
    """Pre-aggregate trips for the fare, payment and flow marts in `build_all_marts`."""
    return _aggregate_totals(staged, _SHARED_KEY)


def _roll_up_totals(shared_df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    agg_overrides = {"min_fare": F.min, "max_fare": F.max}
    measure_columns = shared_df.columns[len(_SHARED_KEY) :]
    aggregates = {
        name: agg_overrides.get(name, F.sum)(name) for name in measure_columns
    }
    return shared_df.groupBy(*key).agg(*alias_columns(aggregates))


def _sum(name: str) -> Column:
    return round_to_integer(F.col(f"{name}_sum")) / 100


def _mean(name: str) -> Column:
    return round_to_integer(F.try_divide(f"{name}_sum", f"{name}_count")) / 100


def _select_mart_columns(
    totals: DataFrame, key: tuple[str, ...], **measures: Column
) -> DataFrame:
    return totals.select(*key, "trip_count", *alias_columns(measures))


def zone_hourly_demand(staged: DataFrame) -> DataFrame:
    """Aggregate demand by pickup zone, hour, weekday, feed and month.

    `total_revenue` includes fares only. `avg_speed_mph` is the mean of the per-trip speeds.
    """
    speed = speed_mph(F.col("trip_distance_miles"), F.col("trip_duration_mins"))
    measures = dict(
        trip_count=F.count("*"),
        avg_fare=rounded_mean("fare_amount"),
        avg_distance_miles=rounded_mean("trip_distance_miles"),
        avg_duration_mins=rounded_mean("trip_duration_mins"),
        avg_tip_pct=rounded_mean("tip_pct"),
        total_revenue=rounded_sum("fare_amount"),
        avg_passengers=rounded_mean("passenger_count"),
        avg_speed_mph=rounded_mean(speed),
    )
    return staged.groupBy(*DEMAND_KEY).agg(*alias_columns(measures))


def fare_analysis(staged: DataFrame) -> DataFrame:
    """Aggregate fares and tips by zone name, feed, payment code, time segment and month.

    In this mart, `total_revenue` is the total amount billed. Locations with the same name are
    grouped as one zone.
    """
    return _build_fare_mart(_aggregate_totals(staged, FARE_KEY))


def _build_fare_mart(totals: DataFrame) -> DataFrame:
    return _select_mart_columns(
        totals,
        FARE_KEY,
        avg_fare=_mean("fare"),
        min_fare=F.round("min_fare", 2),
        max_fare=F.round("max_fare", 2),
        avg_tip_pct=_mean("tip_pct"),
        avg_tip_pct_when_tipped=_mean("tipped_pct"),
        pct_trips_with_tip=rounded_percent("tipped_trips", "trip_count"),
        total_fare_revenue=_sum("fare"),
        total_tip_revenue=_sum("tip"),
        total_revenue=_sum("billed"),
    )


def payment_totals(staged: DataFrame) -> DataFrame:
    """Build the payment mart without shares, so it can run as a streaming aggregation."""
    return _select_payment_columns(_aggregate_totals(staged, PAYMENT_KEY))


def _select_payment_columns(totals: DataFrame) -> DataFrame:
    measures = {
        "total_fare": _sum("fare"),
        "total_tips": _sum("tip"),
        "avg_tip_pct": _mean("tip_pct"),
    }
    totals = _select_mart_columns(totals, PAYMENT_KEY, **measures)
    payment_type_column, *other_columns = totals.columns
    return totals.select(
        payment_type_column, payment_label().alias("payment_label"), *other_columns
    )


def with_payment_shares(totals: DataFrame) -> DataFrame:
    """Add `payment_share_pct`, each row's share of all trips in its borough and month."""
    borough_trips = group_total("trip_count", [*PERIOD_COLUMNS, "pickup_borough"])
    return totals.withColumn(
        "payment_share_pct", rounded_percent("trip_count", borough_trips)
    )


def payment_trends(staged: DataFrame) -> DataFrame:
    """Compute trips, fares, tips and share by payment code, borough, feed, time segment and month."""
    return with_payment_shares(payment_totals(staged))


def borough_comparison(staged: DataFrame) -> DataFrame:
    """Aggregate flows by non-null borough pair, feed and month. `total_revenue` is fares only."""
    return _build_flow_mart(_aggregate_totals(staged, FLOW_KEY))


def _build_flow_mart(totals: DataFrame) -> DataFrame:
    flows = _select_mart_columns(
        totals.dropna(subset=["pickup_borough", "dropoff_borough"]),
        FLOW_KEY,
        avg_fare=_mean("fare"),
        avg_distance=_mean("miles"),
        avg_duration=_mean("minutes"),
        total_revenue=_sum("fare"),
        avg_tip_pct=_mean("tip_pct"),
        rush_hour_pct=rounded_percent("rush_trips", "trip_count"),
    )
    return flows.withColumn(
        "is_cross_borough", F.col("pickup_borough") != F.col("dropoff_borough")
    )


def build_all_marts(staged: DataFrame, shared_df: DataFrame) -> dict[str, DataFrame]:
    """Build all four marts, keyed by name.

    Only two scans are needed if `shared_df`, the output of `shared_totals`, is cached or stored.
    """
    return {
        DEMAND_MART: zone_hourly_demand(staged),
        FARE_MART: _build_fare_mart(_roll_up_totals(shared_df, FARE_KEY)),
        PAYMENT_MART: with_payment_shares(
            _select_payment_columns(_roll_up_totals(shared_df, PAYMENT_KEY))
        ),
        FLOW_MART: _build_flow_mart(_roll_up_totals(shared_df, FLOW_KEY)),
    }


def preview(mart: DataFrame, key: tuple[str, ...], num_rows: int = 10) -> DataFrame:
    """Return the first `num_rows` rows of a mart, ordered by `key` for a deterministic result."""
    other_columns = [name for name in mart.columns if name not in key]
    return mart.select(*key, *other_columns).orderBy(nulls_last(*key)).limit(num_rows)


MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    DEMAND_MART: zone_hourly_demand,
    FARE_MART: fare_analysis,
    PAYMENT_MART: payment_trends,
    FLOW_MART: borough_comparison,
}
