"""Queries that fit a model on the trip history and apply it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.models import forecast, predictions, profiles, tariff
from farelake.models.anomalies import AnomalyModel
from farelake.plans.inputs import history, read_paid_history, raw_rows
from farelake.schemas import ROUTE_KEY

# By default, models train on pickups before the cutoff and predict on the rest.
HISTORY_START = date(2025, 8, 1)
CUTOFF = date(2026, 1, 1)

_TRIP_COLUMNS = ("taxi_type", "pickup_datetime", *ROUTE_KEY)


def _split(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("pickup_datetime") < F.lit(cutoff).cast("timestamp_ntz")
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each feed's monthly tariff as a base fare plus per-mile and per-minute rates."""
    return tariff.fare_tariff_fit(read_paid_history(spark, data_dir))


def trip_duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the duration of each holdout trip from its route, distance and time of day."""
    train_df, test_df = _split(
        predictions.get_duration_training_trips(history(spark, data_dir)), cutoff
    )
    predicted_mins = predictions.fit_duration_model(train_df).alias("predicted_mins")
    return test_df.select(
        *_TRIP_COLUMNS, "trip_distance", "trip_duration_mins", predicted_mins
    )


def generous_tip_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability of a tip of 20% or more for each holdout trip paid by card."""
    train_df, test_df = _split(
        predictions.get_tip_training_trips(history(spark, data_dir)), cutoff
    )
    probability = predictions.fit_generous_tip_model(train_df).alias(
        "generous_probability"
    )
    return test_df.select(*_TRIP_COLUMNS, "fare_amount", "is_generous", probability)


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    since: date = HISTORY_START,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Forecast four weeks of daily pickups per location, with actuals for comparison."""
    return forecast.zone_demand_forecast(history(spark, data_dir), since, cutoff)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into four clusters by their daily demand profile."""
    return profiles.zone_profile_clusters(history(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each raw trip for anomalies against the history, with a reason and a review flag."""
    return AnomalyModel.fit(read_paid_history(spark, data_dir)).score(
        raw_rows(spark, data_dir)
    )
