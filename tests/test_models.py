"""Tests comparing models with reference implementations and checking accuracy on held-out trips."""

from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.models import forecast, linear, predictions, profiles, tariff
from farelake.models.anomalies import AnomalyModel
from farelake.operators.cleaning import normalize
from farelake.plans import analytics, inputs, models
from farelake.plans.sql import load_statement
from tests import rows
from tests.comparison import assert_rows, select, values

PAID_TRIPS_SQL = f"({load_statement('paid_trips')})"
TIMED_TRIPS_SQL = (
    "trip_history WHERE trip_distance > 0 AND trip_duration_mins BETWEEN 1 AND 240"
)


def test_sigma_clipping_matches_iterative_outlier_removal(spark, data_dir):
    expected = []
    fares_sql = (
        f"SELECT pulocationid, list(fare_amount) FROM {PAID_TRIPS_SQL} GROUP BY ALL"
    )
    for location, fares in select(data_dir, fares_sql):
        inliers, passes = np.array(fares), 0
        while passes < 10 and np.ptp(inliers):
            inlier_mask = (
                np.round(np.abs(inliers - inliers.mean()) / inliers.std(), 2) <= 3
            )
            if inlier_mask.all():
                break
            inliers, passes = inliers[inlier_mask], passes + 1
        expected.append(
            (location, len(fares), len(inliers), passes, inliers.mean(), inliers.std())
        )
    assert_rows(analytics.fare_sigma_clipping(spark, data_dir), expected)


def test_tariff_matches_least_squares_fit(spark, data_dir):
    training_sql = f"""SELECT taxi_type, year, month,
                        list([1, trip_distance, trip_duration_mins]), list(fare_amount)
                 FROM {PAID_TRIPS_SQL} WHERE trip_duration_mins BETWEEN 1 AND 240
                 GROUP BY ALL HAVING count(*) >= 10"""
    expected = []
    for *group_key, design_matrix, fares in select(data_dir, training_sql):
        coefficients = np.linalg.lstsq(design_matrix, fares)[0]
        rmse = np.sqrt(np.mean((design_matrix @ coefficients - fares) ** 2))
        expected.append((*group_key, len(fares), *coefficients, rmse))
    assert_rows(models.fare_tariff_fit(spark, data_dir), expected)


def test_tariff_is_null_when_distance_and_duration_are_collinear(spark):
    trips = [
        rows.silver_trip(seconds=180 * n, trip_distance=0.7 * n) for n in range(1, 13)
    ]
    fit_df = tariff.fare_tariff_fit(rows.history(spark, trips))
    assert_rows(fit_df, [("yellow", "2026", "02", 12, None, None, None, None)])


def test_duration_model_beats_median_baseline(spark, sample_dir):
    scored_pdf = models.trip_duration_model(spark, sample_dir).toPandas()
    [(train_median, holdout_count)] = select(
        sample_dir,
        f"""SELECT median(trip_duration_mins) FILTER (pickup_datetime < '2026-01-01'),
                   count(*) FILTER (pickup_datetime >= '2026-01-01') FROM {TIMED_TRIPS_SQL}""",
    )
    mae = (scored_pdf.predicted_mins - scored_pdf.trip_duration_mins).abs().mean()
    assert len(scored_pdf) == holdout_count
    assert scored_pdf.predicted_mins.between(1, 240).all()
    assert mae <= 0.7 * (train_median - scored_pdf.trip_duration_mins).abs().mean()


def assert_ranks_and_is_calibrated(scored_df):
    pdf = scored_df.toPandas()
    positives = pdf.is_generous.sum()
    ranks = pdf.generous_probability.rank()
    mann_whitney_u = ranks[pdf.is_generous].sum() - positives * (positives + 1) / 2
    assert mann_whitney_u / positives / (len(pdf) - positives) >= 0.65
    assert pdf.generous_probability.mean() == pytest.approx(
        positives / len(pdf), abs=0.05
    )


def test_tip_model_meets_auc_threshold_and_is_calibrated(spark, sample_dir):
    assert_ranks_and_is_calibrated(models.generous_tip_model(spark, sample_dir))


@pytest.mark.parametrize("tip_pct", [0.0, 25.0])
def test_tip_model_stays_calibrated_with_data_skewed_to_one_route(
    spark, sample_dir, tip_pct
):
    trips_df = predictions.get_tip_training_trips(inputs.history(spark, sample_dir))
    template_trip = rows.silver_trip(tip_pct=tip_pct)
    constant_columns = {
        name: F.lit(template_trip[name]) for name in trips_df.columns[3:16]
    }
    pickup_time = F.expr("make_timestamp_ntz(year, month, 5, 8, 0, 0)")
    hot_route_df = trips_df.where(F.hash("pickup_datetime") % 2 == 0).withColumns(
        constant_columns
    )
    trips_df = predictions.get_tip_training_trips(
        trips_df.union(hot_route_df.withColumn("pickup_datetime", pickup_time))
    )
    probability = predictions.fit_generous_tip_model(trips_df.where("year = '2025'"))
    holdout_df = trips_df.where("year = '2026'")
    assert_ranks_and_is_calibrated(
        holdout_df.withColumn("generous_probability", probability)
    )


def test_fit_mean_uses_all_trips_and_learns_one_weight_per_category(spark):
    trips_df = spark.range(30_000).selectExpr(
        "element_at(array(1L, 301L, NULL), int(id % 3) + 1) AS place", "id % 3 AS label"
    )
    features = linear.Features({"place": F.col("place")}, {})
    score = linear.fit_mean(
        trips_df, features, F.col("label"), prior_trips=10, default=0
    ).score()
    places_df = spark.sql("VALUES (1L), (301L), (NULL), (601L)").toDF("place")
    actual = values(places_df.select(score.alias("score")), "score")
    assert actual == pytest.approx([0, 1, 2, 1], abs=0.002)


@pytest.mark.parametrize("training_trips", [0, 1, 2000])
def test_models_predict_in_range_without_target_columns_for_any_training_size(
    spark, odd_dir, training_trips
):
    trips_df = inputs.history(spark, odd_dir)
    predicted_mins = predictions.fit_duration_model(
        predictions.get_duration_training_trips(trips_df).limit(training_trips)
    )
    probability = predictions.fit_generous_tip_model(
        predictions.get_tip_training_trips(trips_df).limit(training_trips)
    )
    tip_input_df = trips_df.drop("tip_amount", "tip_pct", "total_amount")
    duration_input_df = tip_input_df.drop(
        "dropoff_datetime", "trip_duration_mins", "fare_amount"
    )
    assert all(
        0 <= value <= 1 for (value,) in tip_input_df.select(probability).collect()
    )
    assert all(
        1 <= value <= 240
        for (value,) in duration_input_df.select(predicted_mins).collect()
    )


def test_forecast_includes_actuals_and_baselines_for_28_days(spark, data_dir):
    pickup_dates = defaultdict(list)
    for location, day in select(
        data_dir, "SELECT pulocationid, pickup_datetime::DATE FROM trip_history"
    ):
        pickup_dates[location].append(day)
    horizon = [models.CUTOFF + timedelta(days=offset) for offset in range(28)]
    training_dates = {
        date(2025, 8, 1) + timedelta(days=offset) for offset in range(153)
    }
    expected = [
        (location, day, days.count(day), sum(d in training_dates for d in days) / 153)
        for location, days in pickup_dates.items()
        if min(days) < horizon[0]
        for day in horizon
    ]
    forecast_df = models.zone_demand_forecast(spark, data_dir)
    assert_rows(forecast_df.drop("forecast_trips"), expected)
    assert all(
        0 <= trip_count < np.inf for trip_count in values(forecast_df, "forecast_trips")
    )


def error_ratio(forecast_df):
    model_rmse, baseline_rmse = forecast_df.select(
        [
            F.sqrt(F.avg((F.col(name) - F.col("actual_trips")) ** 2))
            for name in ("forecast_trips", "baseline_trips")
        ]
    ).first()
    return model_rmse / baseline_rmse


def test_forecast_beats_baseline_on_large_dataset_and_adapts_to_new_zone(
    spark, sample_dir
):
    trips_df = inputs.history(spark, str(Path(sample_dir).with_name("sf0.1")))
    new_zone_df = spark.range(300 * 35).selectExpr(
        "999L AS pulocationid",
        "TIMESTAMP_NTZ '2025-12-25' + make_dt_interval(id % 35) AS pickup",
    )
    extended_df = trips_df.select("pulocationid", "pickup_datetime").union(new_zone_df)
    for input_df in trips_df, extended_df:
        forecast_df = forecast.zone_demand_forecast(
            input_df, models.HISTORY_START, models.CUTOFF
        )
        assert error_ratio(forecast_df) <= 0.95
    daily_forecasts = values(forecast_df.where("pulocationid = 999"), "forecast_trips")
    assert daily_forecasts == pytest.approx([300] * 28, rel=0.15)


def test_forecast_is_accurate_without_future_data_leakage(spark, sample_dir):
    forecast_df = models.zone_demand_forecast(spark, sample_dir)
    assert error_ratio(forecast_df) <= 1.1

    train_df = inputs.history(spark, sample_dir).where(F.year("pickup_datetime") < 2026)
    refit_df = forecast.zone_demand_forecast(
        train_df, models.HISTORY_START, models.CUTOFF
    )
    assert_rows(
        refit_df.drop("actual_trips"), forecast_df.drop("actual_trips").collect()
    )


def test_each_location_is_assigned_to_nearest_centroid(spark, data_dir):
    hours_sql = """SELECT pulocationid, list(hour(pickup_datetime)) FROM trip_history
               GROUP BY ALL HAVING count(*) >= 10"""
    counts = {
        key: np.bincount(hours, minlength=24)
        for key, hours in select(data_dir, hours_sql)
    }
    shares = {location: count / count.sum() for location, count in counts.items()}
    assignments = models.zone_profile_clusters(spark, data_dir).collect()
    members = defaultdict(list)
    for row in assignments:
        members[row.cluster_id].append(row.pulocationid)
    centroids = {
        key: np.mean([shares[loc] for loc in ids], axis=0)
        for key, ids in members.items()
    }

    assert len(assignments) == len(counts)
    assert len(centroids) == min(4, len(counts))
    for location, trip_count, peak_hour, cluster, distance in assignments:
        distances = {
            key: np.linalg.norm(shares[location] - c) for key, c in centroids.items()
        }
        assert (trip_count, peak_hour) == (
            counts[location].sum(),
            counts[location].argmax(),
        )
        assert cluster == min(members[cluster])
        assert distance == pytest.approx(distances[cluster], abs=1e-10)
        assert distance <= min(distances.values()) + 1e-10


def test_locations_with_identical_profiles_share_a_cluster(spark):
    demand_by_location = {1: (0, 10), 2: (0, 30), 3: (5, 10), 4: (5, 9)}
    trips = [
        rows.silver_trip(rows.add_seconds(3600 * hour_offset), pulocationid=location)
        for location, (hour_offset, count) in demand_by_location.items()
        for _ in range(count)
    ]
    clusters_df = profiles.zone_profile_clusters(rows.history(spark, trips))
    assert_rows(
        clusters_df, [(1, 10, 8, 1, 0.0), (2, 30, 8, 1, 0.0), (3, 10, 13, 3, 0.0)]
    )


def test_every_raw_row_gets_non_null_review_flag(spark, data_dir):
    review_flags = values(models.trip_anomaly_scores(spark, data_dir), "needs_review")
    assert len(review_flags) == inputs.raw_rows(spark, data_dir).count()
    assert None not in review_flags


def test_anomaly_model_flags_inflated_and_missing_fares(spark, sample_dir):
    model = AnomalyModel.fit(inputs.read_paid_history(spark, sample_dir))
    trips_df = inputs.cleaned_period(spark, sample_dir, inputs.LOAD_PERIOD)

    def compute_match_rate(condition, df):
        return model.score(df).agg(F.avg(F.expr(condition).cast("int"))).first()[0]

    # The fares are deliberately corrupted for the test.
    overcharged_df = trips_df.withColumn("fare_amount", F.col("fare_amount") * 5)
    assert compute_match_rate("needs_review", trips_df) < 0.02
    assert (
        compute_match_rate("needs_review AND main_signal = 'high_fare'", overcharged_df)
        > 0.9
    )

    null_fare_df = normalize(
        rows.feeds(spark, yellow=[rows.raw_trip(fare_amount=None)])
    )
    scored_df = model.score(null_fare_df).select(
        "anomaly_score", "main_signal", "needs_review"
    )
    assert_rows(scored_df, [(None, "unscorable", True)])
