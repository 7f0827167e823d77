"""Models for trip duration and the probability of a generous tip."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.trips import CARD, is_rush_hour, is_weekend
from farelake.models.linear import Features, fit_log_odds, fit_mean
from farelake.operators.cleaning import DEFAULT_LIMITS
from farelake.operators.staging import has_plausible_duration, paid_trips
from farelake.schemas import ROUTE_KEY

GENEROUS_TIP_PCT = 20.0

# Typical trip values, used to scale features and as the fallback prediction without training data.
_TYPICAL_MILES = 2.5
_TYPICAL_MINUTES = 15.0
_TYPICAL_FARE = 18.0


def _clamp(value: Column | str, low: float, high: float) -> Column:
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))


def _log_features(
    name: str, reference_value: float, limits: tuple[float, float]
) -> dict[str, Column]:
    """Return a log-scaled column, binned in 5% steps for pre-aggregation, and its square."""
    log_value = F.rint(F.log(_clamp(name, *limits) / reference_value) * 20) / 20
    return {"size": log_value, "size_squared": log_value * log_value}


def _location_features() -> dict[str, Column]:
    names = ("taxi_type", "pickup_borough", "dropoff_borough", *ROUTE_KEY)
    return {name: F.col(name) for name in names}


def get_duration_training_trips(trips: DataFrame) -> DataFrame:
    """Return the silver trips with a positive distance and a plausible duration."""
    return trips.filter((F.col("trip_distance") > 0) & has_plausible_duration())


def fit_duration_model(trips: DataFrame) -> Column:
    """Fit on `get_duration_training_trips` and return a column of predicted minutes.

    Only features known at pickup are used. Delays are multiplicative, so the model is log-linear
    and predicts the median.
    """
    weekend = is_weekend("pickup_datetime").cast("int")
    time_features = {
        "hour": 24 * weekend + F.hour("pickup_datetime"),
        "segment": 2 * weekend + is_rush_hour("pickup_datetime").cast("int"),
    }
    model = fit_mean(
        trips,
        Features(
            _location_features() | time_features,
            _log_features("trip_distance", _TYPICAL_MILES, DEFAULT_LIMITS.miles),
        ),
        F.log("trip_duration_mins"),
        prior_trips=10,
        default=math.log(_TYPICAL_MINUTES),
    )
    return _clamp(F.exp(model.score()), *DEFAULT_LIMITS.minutes)


def get_tip_training_trips(trips: DataFrame) -> DataFrame:
    """Return the paid silver trips with a recorded card tip, labelled with `is_generous`."""
    has_recorded_tip = (F.col("payment_type") == CARD) & F.col("tip_pct").isNotNull()
    card_trips = paid_trips(trips).filter(has_recorded_tip)
    return card_trips.withColumn("is_generous", F.col("tip_pct") >= GENEROUS_TIP_PCT)


def fit_generous_tip_model(trips: DataFrame) -> Column:
    """Fit on `get_tip_training_trips` and return a column with the probability of a generous tip.

    The features cover location, time of day and fare.
    """
    hour = F.hour("pickup_datetime")
    part_of_day = (hour >= 6).cast("int") + (hour >= 17).cast("int")
    time_features = {"hour": hour, "part_of_day": part_of_day}
    model = fit_log_odds(
        trips,
        Features(
            _location_features() | time_features,
            _log_features("fare_amount", _TYPICAL_FARE, DEFAULT_LIMITS.fare),
        ),
        F.col("is_generous"),
        prior_trips=10,
    )
    return 1 / (1 + F.exp(-model.score()))
