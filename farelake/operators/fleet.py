"""Estimate the minimum fleet size needed to serve a day's trips.

A shift is a chain of trips in which the vehicle can reach each pickup from the previous dropoff.
Each link saves one vehicle, so fleet size is the number of trips minus the number of links (Vazifeh
et al., "Addressing the minimum fleet problem in on-demand urban mobility", Nature 2018).

The optimum is a maximum matching over all compatible trip pairs, which are too many to enumerate.
Within a pool, such as a location, idle vehicles are interchangeable, so matching reduces to counting
pickups and dropoffs per minute. Unmatched events carry over to progressively wider pools. Each pool
and day has at most two rows per minute, regardless of trip volume.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.measures import running_total
from farelake.functions.wallclock import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    epoch_micros,
    window_number,
)
from farelake.operators.staging import has_plausible_duration

_DAY_KEY = ("service_date", "taxi_type")
_LINK_COLUMNS = ("same_location_links", "same_borough_links", "citywide_links")


@dataclass(frozen=True)
class TransferTimes:
    """Minimum time between a dropoff and the next pickup, in whole minutes, by proximity."""

    same_location: int = 3
    same_borough: int = 15
    citywide: int = 30

    def __post_init__(self) -> None:
        if not 0 <= self.same_location <= self.same_borough <= self.citywide:
            raise ValueError(
                "transfer times must not be negative or shrink with distance"
            )


def _build_vehicle_events(trips: DataFrame) -> DataFrame:
    """Explode each trip into a pickup event (minute rounded down) and a dropoff event (rounded up)."""

    def build_event(
        prefix: str, location_column: str, minute: Column, is_dropoff: bool
    ) -> Column:
        # Treat a location with no known borough as its own borough.
        borough = F.coalesce(f"{prefix}_borough", F.concat(F.lit("#"), location_column))
        location_fields = (
            borough.alias("borough"),
            F.col(location_column).alias("location"),
        )
        return F.struct(
            *location_fields, minute.alias("minute"), F.lit(is_dropoff).alias("frees")
        )

    pickup_minute = window_number("pickup_datetime", SECONDS_PER_MINUTE)
    dropoff_minute = F.ceil(
        epoch_micros("dropoff_datetime") / (SECONDS_PER_MINUTE * MICROS_PER_SECOND)
    )
    event_pair = F.array(
        build_event("pickup", "pulocationid", pickup_minute, is_dropoff=False),
        build_event("dropoff", "dolocationid", dropoff_minute, is_dropoff=True),
    )
    events = trips.select(
        F.to_date("pickup_datetime").alias("service_date"),
        "taxi_type",
        F.inline(event_pair),
    )
    return events.withColumns({"trips": F.lit(1), "unlinked": F.lit(1)})


def _event_tick(transfer_minutes: int) -> Column:
    """Return a half-minute sort key that orders newly available vehicles before same-minute pickups."""
    minute = F.col("minute")
    return F.when(F.col("frees"), 2 * (minute + transfer_minutes)).otherwise(
        2 * minute + 1
    )


def _signed_count(column: str) -> Column:
    return F.when(F.col("frees"), F.col(column)).otherwise(-F.col(column))


def _aggregate_by_minute(events: DataFrame, pool_key: list[str]) -> DataFrame:
    count_columns = [
        name for name in ("trips", "unlinked", *_LINK_COLUMNS) if name in events.columns
    ]
    grouped = events.groupBy(*_DAY_KEY, *pool_key, "minute", "frees")
    return grouped.agg(*(F.sum(name).alias(name) for name in count_columns))


def _link(
    events: DataFrame,
    pool_key: list[str],
    transfer_minutes: int,
    max_idle_minutes: int | None,
    link_column: str,
) -> DataFrame:
    """Match each unlinked pickup to the most recently available vehicle in its pool (LIFO), if any.

    A vehicle waits less than `max_idle_minutes`; after that, a wider pool can use it just as well.
    Idle vehicles form a stack, so matches follow from its depth: pickups are capped by the depth
    above the trailing minimum, and dropoffs by the depth above the upcoming minimum.
    """
    stack_depths = (
        events.withColumn("tick", _event_tick(transfer_minutes))
        .withColumn(
            "after",
            running_total(_signed_count("unlinked"), [*pool_key, *_DAY_KEY], ["tick"]),
        )
        .withColumn("before", F.col("after") - _signed_count("unlinked"))
    )
    pool_window = Window.partitionBy(*pool_key, *_DAY_KEY).orderBy("tick")
    if max_idle_minutes is None:
        capacity = F.col("before") - F.min("before").over(pool_window)
    else:
        pickup_capacity = F.col("before") - F.min("before").over(
            pool_window.rangeBetween(-2 * max_idle_minutes, 0)
        )
        dropoff_capacity = F.col("after") - F.min("after").over(
            pool_window.rangeBetween(0, 2 * max_idle_minutes)
        )
        capacity = F.when(F.col("frees"), dropoff_capacity).otherwise(pickup_capacity)
    with_links = stack_depths.withColumn(link_column, F.least(capacity, "unlinked"))
    return with_links.withColumn("unlinked", F.col("unlinked") - F.col(link_column))


def minimum_fleet_size(
    trips: DataFrame, transfers: TransferTimes = TransferTimes()
) -> DataFrame:
    """Estimate the minimum fleet size per feed and day by chaining trips into shifts.

    `fleet_size` is an upper bound, since every link is feasible. `fleet_lower_bound` assumes that
    every transfer takes only the same-location time. The true minimum lies between the two.
    Trips with implausible durations are excluded.
    """
    location_mins = transfers.same_location
    borough_mins = transfers.same_borough
    city_mins = transfers.citywide
    has_positive_duration = F.col("dropoff_datetime") > F.col("pickup_datetime")
    events = _build_vehicle_events(
        trips.filter(has_plausible_duration() & has_positive_duration)
    )
    location_key = ["location", "borough"]
    borough_key = ["borough"]
    # After aggregating by minute, a day is small enough for one task to process every pool level.
    events = _aggregate_by_minute(events, location_key).repartition(*_DAY_KEY)
    events = _link(
        events,
        location_key,
        location_mins,
        borough_mins - location_mins,
        _LINK_COLUMNS[0],
    )
    events = _link(
        _aggregate_by_minute(events, borough_key),
        borough_key,
        borough_mins,
        city_mins - borough_mins,
        _LINK_COLUMNS[1],
    )
    events = _link(
        _aggregate_by_minute(events, []), [], city_mins, None, _LINK_COLUMNS[2]
    )
    return (
        events.withColumn(
            "busy",
            -running_total(
                _signed_count("trips"), _DAY_KEY, [_event_tick(location_mins)]
            ),
        )
        .filter(~F.col("frees"))
        .groupBy("taxi_type", "service_date")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("unlinked").alias("fleet_size"),
            F.max("busy").alias("fleet_lower_bound"),
            *(F.sum(name).alias(name) for name in _LINK_COLUMNS),
        )
        .withColumn("trips_per_shift", F.col("trip_count") / F.col("fleet_size"))
    )
