"""Clean raw meter records into silver trips: normalize, deduplicate, validate and enrich.

The same code path handles every feed and any number of periods, in both batch and streaming jobs.
It requires a single shuffle, on the deduplication key.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions import trips as trip
from farelake.functions.columns import (
    all_of,
    all_not_null,
    is_true,
    nulls_last,
    union_all,
)
from farelake.functions.measures import row_number_in_group
from farelake.functions.wallclock import in_partition_period
from farelake.operators.zones import with_zone_names
from farelake.schemas import (
    FEED_PERIOD_COLUMNS,
    ROUTE_KEY,
    SILVER_TRIPS_SCHEMA,
    TRIP_KEY,
)

# Each feed's prefix for the `pickup_datetime` and `dropoff_datetime` columns.
TIMESTAMP_PREFIXES = {"yellow": "tpep_", "green": "lpep_", "fhv": ""}

# Rows that match on these columns are duplicates. Pickup time comes first because sorting is
# fastest with a high-cardinality leading key.
DEDUP_KEY = (*TRIP_KEY, *FEED_PERIOD_COLUMNS)

# Deduplication keeps the first row in ascending order of these columns; NaN, then null, sorts last.
DEDUP_ORDER = (
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_distance",
    "passenger_count",
    "payment_type",
)


@dataclass(frozen=True)
class ValidationLimits:
    """Inclusive bounds for a valid trip record."""

    fare: tuple[float, float] = (3.0, 500.0)
    miles: tuple[float, float] = (0.1, 200.0)
    location: tuple[int, int] = (1, 263)
    passengers: tuple[int, int] = (1, 8)
    minutes: tuple[float, float] = (1, 240)
    feeds_counting_passengers: tuple[str, ...] = ("yellow",)


DEFAULT_LIMITS = ValidationLimits()


def standardize_column_names(raw_df: DataFrame, feed: str) -> DataFrame:
    """Lower-case the column names, strip the feed's timestamp prefix and add `taxi_type`."""
    names = (
        name.lower().removeprefix(TIMESTAMP_PREFIXES[feed]) for name in raw_df.columns
    )
    return raw_df.toDF(*names).withColumn("taxi_type", F.lit(feed))


def union_feeds(feeds: Mapping[str, DataFrame], *columns: Column | str) -> DataFrame:
    """Union the raw feeds, selecting `taxi_type`, `year`, `month` and the given columns."""
    return union_all(
        standardize_column_names(raw_df, feed).select(
            "taxi_type", "year", "month", *columns
        )
        for feed, raw_df in feeds.items()
    )


def normalize(feeds: Mapping[str, DataFrame], *extra_cols: Column | str) -> DataFrame:
    """Union the metered feeds, casting the columns used in cleaning to a common schema.

    Values that fail to cast become null and are then rejected by the validation rules. Counts and
    codes are truncated toward zero.
    """
    timestamps = (F.col(name).try_cast("timestamp_ntz") for name in TRIP_KEY[:2])
    locations = (F.col(name).try_cast("bigint") for name in ROUTE_KEY)
    codes = (
        F.col(name).try_cast("double").try_cast("int").alias(name)
        for name in ("passenger_count", "payment_type")
    )
    amounts = (
        F.col(name).try_cast("double")
        for name in ("trip_distance", "fare_amount", "tip_amount", "total_amount")
    )
    return union_feeds(feeds, *timestamps, *locations, *codes, *amounts, *extra_cols)


def rules(limits: ValidationLimits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Return the validation rules for normalized rows by name, in audit precedence order."""
    requires_passenger_count = F.col("taxi_type").isin(
        list(limits.feeds_counting_passengers)
    )
    return {
        "missing_field": all_not_null(TRIP_KEY),
        "fare": F.col("fare_amount").between(*limits.fare),
        "distance": F.col("trip_distance").between(*limits.miles),
        "location": all_of(F.col(name).between(*limits.location) for name in ROUTE_KEY),
        "passengers": ~requires_passenger_count
        | F.col("passenger_count").between(*limits.passengers),
        "period": in_partition_period("pickup_datetime"),
        "duration": trip.duration_mins().between(*limits.minutes),
    }


def broken_rules(limits: ValidationLimits = DEFAULT_LIMITS) -> dict[str, Column]:
    """Return each rule's violation condition. A rule that evaluates to null counts as violated."""
    return {name: ~is_true(condition) for name, condition in rules(limits).items()}


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one row per trip in each file, choosing the first by `DEDUP_ORDER`.

    Spark also applies the window group limit before the shuffle, so each map task emits at most
    one row per trip, however heavily it is duplicated.
    """
    ranked = df.withColumn(
        "copy", row_number_in_group(DEDUP_KEY, nulls_last(*DEDUP_ORDER))
    )
    return ranked.filter(F.col("copy") == 1).drop("copy")


def dedup_sort_key() -> Column:
    """Return a struct sort key that is smallest for the row that `deduplicate` keeps."""
    fields = (
        field
        for name in DEDUP_ORDER
        for field in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))
    )
    return F.struct(*fields)


def aggregate_duplicates(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep the same rows as `deduplicate`, also computing `aggregates` over each duplicate group."""
    grouped = df.groupBy(*DEDUP_KEY).agg(
        F.min(dedup_sort_key()).alias("survivor"), *aggregates
    )
    retained_values = {name: F.col("survivor")[name] for name in DEDUP_ORDER}
    return grouped.withColumns(retained_values).drop("survivor")


def filter_valid(df: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS) -> DataFrame:
    """Return the normalized rows that pass every validation rule."""
    return df.filter(all_of(rules(limits).values()))


def derived_columns() -> dict[str, Column]:
    """Return the silver column expressions derived from a normalized row, keyed by name."""
    return {
        "trip_duration_mins": trip.duration_mins(),
        "pickup_hour": F.hour("pickup_datetime"),
        "pickup_day_of_week": F.dayofweek("pickup_datetime"),
        "is_weekend": trip.is_weekend("pickup_datetime"),
        "is_rush_hour": trip.is_rush_hour("pickup_datetime"),
        "tip_pct": trip.tip_pct(),
    }


def enrich(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add derived columns and zone names to normalized rows, and project to the silver schema."""
    return with_zone_names(df.withColumns(derived_columns()), zones).select(
        SILVER_TRIPS_SCHEMA.names
    )


def clean(
    df: DataFrame, zones: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Deduplicate, validate and enrich normalized rows into silver trips.

    Deduplication runs before validation. A reversal sorts ahead of its original charge and then
    fails validation, so both rows are dropped.
    """
    return enrich(filter_valid(deduplicate(df), limits), zones)
