"""Multivariate anomaly detection on trip fare, distance, duration and tip.

A 40-dollar fare and a half-mile distance are each normal, but anomalous in combination. The score
is the Mahalanobis distance from the historical distribution, which catches combinations that range
validation misses. Card and non-card trips are modelled separately, as only card tips are recorded.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import is_finite, is_true
from farelake.functions.trips import CARD, duration_mins
from farelake.periods import PERIOD_COLUMNS
from farelake.schemas import TRIP_KEY
from farelake.sources.storage import materialize

SIGNALS = ("fare", "distance", "duration", "tip")

# Training trips are binned into grid cells of this width (about 5%) along each scaled signal.
_CELL_WIDTH = 0.05

# Added to each variance to keep the covariance invertible if a signal is constant (e.g. cash tips).
_VARIANCE_FLOOR = 0.03**2

# Outlier cutoff for the refit: the square root of the 99.9th percentile of chi-squared(4).
_TRIMMED_SCORE = 4.3


def _scaled_signals() -> dict[str, Column]:
    """Return the signals scaled by asinh, which is log-like but defined for all real values."""
    tip_rate = F.coalesce("tip_amount", F.lit(0.0)) / F.greatest(
        F.abs("fare_amount"), F.lit(1.0)
    )
    values = ("fare_amount", "trip_distance", "trip_duration_mins", tip_rate)
    return dict(zip(SIGNALS, map(F.asinh, values)))


def _is_card_payment() -> Column:
    return is_true(F.col("payment_type") == CARD)


def _is_complete() -> Column:
    return is_finite(sum(map(F.col, SIGNALS)))


@dataclass(frozen=True)
class _Bulk:
    """Mean vector and precision (inverse covariance) matrix of a group of trips."""

    mean: np.ndarray
    precision: np.ndarray

    @classmethod
    def by_payment(cls, histogram: DataFrame) -> dict[bool, "_Bulk"]:
        """Fit card and non-card distributions. A group with no trips falls back to the other."""

        def weighted_means(factor: str) -> Column:
            return F.array(
                *(F.expr(f"sum(count * {factor} * {s}) / sum(count)") for s in SIGNALS)
            )

        moments = histogram.groupBy("by_card").agg(
            weighted_means("1"), F.array(*map(weighted_means, SIGNALS))
        )
        regularization = _VARIANCE_FLOOR * np.eye(len(SIGNALS))
        distributions = {
            is_card: cls(
                np.array(mean),
                np.linalg.inv(second_moments - np.outer(mean, mean) + regularization),
            )
            for is_card, mean, second_moments in moments.collect()
        }
        return {
            is_card: distributions.get(is_card) or distributions[not is_card]
            for is_card in (True, False)
            if distributions
        }

    def surprise(self, index: int) -> Column:
        """Return the z-score of a signal, conditional on the other signals."""
        weights = self.precision[index] / np.sqrt(self.precision[index, index])
        weighted_sum = sum(
            F.col(name) * weight for name, weight in zip(SIGNALS, weights.tolist())
        )
        return weighted_sum - float(weights @ self.mean)

    def distance(self) -> Column:
        """Compute the Mahalanobis distance from the signals and their `*_surprise` columns."""
        scales = np.sqrt(self.precision.diagonal())
        terms = (
            F.col(f"{name}_surprise") * scale * (F.col(name) - mean)
            for name, scale, mean in zip(SIGNALS, scales.tolist(), self.mean.tolist())
        )
        return F.sqrt(F.abs(sum(terms)))


def _add_anomaly_scores(df: DataFrame, distributions: dict[bool, _Bulk]) -> DataFrame:
    """Add each signal's conditional z-score and `anomaly_score` (null if a signal is missing)."""

    def apply_by_payment(method: Callable[..., Column], *args) -> Column:
        if not distributions:
            return F.lit(None).cast("double")
        card_value, non_card_value = (
            method(distributions[is_card], *args) for is_card in (True, False)
        )
        return F.when(F.col("by_card"), card_value).otherwise(non_card_value)

    with_z_scores = df.withColumns(
        {
            f"{name}_surprise": apply_by_payment(_Bulk.surprise, i)
            for i, name in enumerate(SIGNALS)
        }
    )
    return with_z_scores.withColumn(
        "anomaly_score", F.when(_is_complete(), apply_by_payment(_Bulk.distance))
    )


def _main_signal() -> Column:
    """Return the name and direction of the signal with the largest absolute conditional z-score."""
    z_scores = {name: F.col(f"{name}_surprise") for name in SIGNALS}
    max_abs_z_score = F.greatest(*map(F.abs, z_scores.values()))
    label = F.when(F.col("anomaly_score").isNull(), "unscorable")
    for name, z_score in z_scores.items():
        label = label.when(z_score == max_abs_z_score, f"high_{name}")
        label = label.when(-z_score == max_abs_z_score, f"low_{name}")
    return label


@dataclass(frozen=True)
class AnomalyModel:
    """Fitted trip distributions and the score threshold for flagging a trip for review."""

    bulks: dict[bool, _Bulk]
    threshold: float | None

    @classmethod
    def fit(cls, trips: DataFrame, contamination: float = 0.01) -> "AnomalyModel":
        """Fit on silver trips, choosing a threshold that flags about a `contamination` fraction.

        Trips are binned in a single pass. The training data contains anomalies too, so the model
        is refitted without the bins that the initial fit scores as outliers.
        """
        binned_signals = (
            (F.rint(signal / _CELL_WIDTH) * _CELL_WIDTH).alias(name)
            for name, signal in _scaled_signals().items()
        )
        bin_counts = trips.groupBy(
            _is_card_payment().alias("by_card"), *binned_signals
        ).count()
        histogram = materialize(bin_counts).filter(_is_complete())
        initial_scores = _add_anomaly_scores(histogram, _Bulk.by_payment(histogram))
        distributions = _Bulk.by_payment(
            initial_scores.filter(F.col("anomaly_score") <= _TRIMMED_SCORE)
        )
        score_tenths = F.ceil(F.col("anomaly_score") * 10)
        threshold = F.percentile(score_tenths, 1 - contamination, F.col("count")) / 10
        return cls(
            distributions,
            _add_anomaly_scores(histogram, distributions).agg(threshold).first()[0],
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Score normalized or silver rows. Rows missing a signal score null and are flagged."""
        prepared = df.withColumns(
            {"trip_duration_mins": duration_mins(), "by_card": _is_card_payment()}
        )
        is_normal = is_true(F.col("anomaly_score") <= F.lit(self.threshold))
        return _add_anomaly_scores(
            prepared.withColumns(_scaled_signals()), self.bulks
        ).select(
            "taxi_type",
            *PERIOD_COLUMNS,
            *TRIP_KEY,
            "fare_amount",
            "trip_distance",
            "trip_duration_mins",
            "tip_amount",
            "anomaly_score",
            _main_signal().alias("main_signal"),
            (~is_normal).alias("needs_review"),
        )
