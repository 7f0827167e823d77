"""Staging layer: paid trips from the silver table, with analyst-facing column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.cleaning import DEFAULT_LIMITS

STAGING_VIEW = "staged_trips"

_COLUMNS = (
    "taxi_type",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_hour",
    "pickup_day_of_week",
    "is_weekend",
    "is_rush_hour",
    "pulocationid AS pickup_location_id",
    "pickup_borough",
    "pickup_zone",
    "dolocationid AS dropoff_location_id",
    "dropoff_borough",
    "dropoff_zone",
    "trip_distance AS trip_distance_miles",
    "trip_duration_mins",
    "passenger_count",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "tip_pct",
    "payment_type",
    "year",
    "month",
)

# Spark treats NaN as greater than any number, so "> 0" alone would not filter it out.
_PAID_FILTER = (
    "fare_amount > 0 AND trip_distance > 0 AND NOT isnan(fare_amount + trip_distance)"
)
_STAGING_FILTER = (
    f"{_PAID_FILTER} AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL"
)


def paid_trips(trips: DataFrame) -> DataFrame:
    """Filter to trips with a positive fare and distance, keeping the silver schema."""
    return trips.filter(_PAID_FILTER)


def has_plausible_duration() -> Column:
    """Return a predicate for silver trips whose duration is within the current cleaning limits."""
    return F.col("trip_duration_mins").between(*DEFAULT_LIMITS.minutes)


def stage(trips: DataFrame) -> DataFrame:
    """Map silver trips to the staging schema, refiltering because older loads were less strict."""
    return trips.filter(_STAGING_FILTER).selectExpr(*_COLUMNS)


def staging_query(silver_table: str) -> str:
    """Return the SQL equivalent of `stage`, for defining a view over `silver_table`."""
    return f"SELECT {', '.join(_COLUMNS)} FROM {silver_table} WHERE {_STAGING_FILTER}"
