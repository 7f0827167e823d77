"""Daily pickup forecasts per location."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import alias_columns
from farelake.functions.measures import sum_where
from farelake.operators.demand import count_trips
from farelake.sources.storage import materialize_with_metrics

# Trip counts at which a location's seasonality and trend get the same weight as the citywide prior.
_WEEKLY_PRIOR_TRIPS = 300
_TREND_PRIOR_TRIPS = 3000

# A location is new if the probability of so late a first trip under constant demand is below this.
_OPENING_CHANCE = 1e-6

_WEEKDAYS = range(7)


class _LookbackWindow(NamedTuple):
    """The last `length` days before the forecast start (day 0)."""

    length: Column

    def middle(self) -> Column:
        """Return the mean of the day offsets."""
        return -(self.length + 1) / 2

    def variance(self) -> Column:
        """Return the variance of the day offsets."""
        return (self.length**2 - 1) / 12

    def share(self, weekday: Column | int) -> Column:
        """Return the fraction of days whose offset modulo 7 equals `weekday`."""
        return F.floor((self.length + weekday) / 7) / self.length


def _seasonality_and_trend_aggregates(lookback: _LookbackWindow) -> dict[str, Column]:
    """Return the numerators and denominators of a location's weekday factors and relative slope.

    Under a linear trend, the trips' mean day offset minus the window midpoint equals the relative
    slope times the variance of the day offsets.
    """
    total = F.col("total")
    return {
        "drift": F.col("day_sum") - total * lookback.middle(),
        "spread": total * lookback.variance(),
        **{f"seen_{weekday}": F.col(f"seen_{weekday}") for weekday in _WEEKDAYS},
        **{f"even_{weekday}": total * lookback.share(weekday) for weekday in _WEEKDAYS},
    }


def zone_demand_forecast(
    trips: DataFrame, training_start: date, forecast_start: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily pickups for `horizon_days` from `forecast_start`, alongside the actuals.

    The model is level * trend * weekday factor, fitted on [`training_start`, `forecast_start`).
    The level is the daily mean since the location opened. The trend and weekday factors are shrunk
    toward citywide estimates, more strongly for locations with few trips. `baseline_trips` is the
    simple daily mean, included as a benchmark.
    """
    location_key = ["pulocationid"]
    training_days = (forecast_start - training_start).days
    day = F.col("day")
    weekday = F.pmod("day", F.lit(7))
    training_count = F.when(
        day.between(-training_days, -1), F.col("trip_count")
    ).otherwise(0)
    daily_counts, metrics = materialize_with_metrics(
        count_trips(
            trips,
            *location_key,
            F.datediff("pickup_datetime", F.lit(forecast_start)).alias("day"),
        ),
        first_day=F.min(F.when(training_count > 0, day)),
    )

    city_days = max(-(metrics["first_day"] or 0), 7)
    location_days = -F.min(F.when(training_count > 0, day))
    is_new = F.pow(location_days / city_days, F.sum(training_count)) < _OPENING_CHANCE
    lookback = _LookbackWindow(F.col("open_days"))
    location_stats = (
        daily_counts.filter(day < 0)
        .groupBy(*location_key)
        .agg(
            F.sum(training_count).alias("total"),
            F.sum(training_count * day).alias("day_sum"),
            F.when(is_new, location_days).otherwise(city_days).alias("open_days"),
            *(
                sum_where(weekday == n, training_count).alias(f"seen_{n}")
                for n in _WEEKDAYS
            ),
        )
        .withColumns(_seasonality_and_trend_aggregates(lookback))
    )
    established = location_stats.filter(lookback.length == city_days)
    city_stats = established.select(
        alias_columns(
            {name: F.sum(name) for name in _seasonality_and_trend_aggregates(lookback)}
        )
    ).first()

    def smoothed_ratio(
        numerator: str, denominator: str, prior_weight: float, default: float
    ) -> Column:
        city_ratio = (
            city_stats[numerator] / city_stats[denominator]
            if city_stats[denominator]
            else default
        )
        return (F.col(numerator) + city_ratio * prior_weight) / (
            F.col(denominator) + prior_weight
        )

    weekday_factors = [
        smoothed_ratio(f"seen_{n}", f"even_{n}", _WEEKLY_PRIOR_TRIPS / 7, 1)
        for n in _WEEKDAYS
    ]
    slope = smoothed_ratio("drift", "spread", _TREND_PRIOR_TRIPS * city_days**2 / 12, 0)
    trend = F.greatest(1 + slope * (day - lookback.middle()), F.lit(0.0))
    forecast = (
        F.col("total")
        / lookback.length
        * trend
        * F.get(F.array(*weekday_factors), weekday)
    )
    return (
        location_stats.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit(horizon_days - 1)))
        )
        .join(daily_counts, [*location_key, "day"], "left")
        .select(
            *location_key,
            F.date_add(F.lit(forecast_start), day).alias("forecast_date"),
            F.coalesce("trip_count", F.lit(0)).alias("actual_trips"),
            (F.col("total") / training_days).alias("baseline_trips"),
            forecast.alias("forecast_trips"),
        )
    )
