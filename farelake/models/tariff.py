"""Monthly tariff estimation from observed fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import alias_columns
from farelake.functions.measures import population_stddev
from farelake.operators.staging import has_plausible_duration
from farelake.periods import PERIOD_COLUMNS

# Miles and minutes are treated as collinear if 1 minus their squared correlation is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def fare_tariff_fit(trips: DataFrame, min_trips: int = 10) -> DataFrame:
    """Fit the base fare, per-mile rate and per-minute rate by least squares, per feed and month.

    A single aggregation computes each month's means and covariances, and the 2x2 normal equations
    are solved in closed form. The fit is null when miles and minutes are collinear.
    """
    miles = "trip_distance"
    minutes = "trip_duration_mins"
    fare = "fare_amount"
    moments = {
        "mean_miles": F.avg(miles),
        "mean_minutes": F.avg(minutes),
        "mean_fare": F.avg(fare),
        "var_miles": population_stddev(miles) ** 2,
        "var_minutes": population_stddev(minutes) ** 2,
        "var_fare": F.var_pop(fare),
        "together": F.covar_pop(miles, minutes),
        "with_miles": F.covar_pop(miles, fare),
        "with_minutes": F.covar_pop(minutes, fare),
    }
    monthly_stats = (
        trips.filter(has_plausible_duration())
        .groupBy("taxi_type", *PERIOD_COLUMNS)
        .agg(F.count("*").alias("trip_count"), *alias_columns(moments))
        .filter(F.col("trip_count") >= min_trips)
    )
    return _solve_normal_equations(monthly_stats).select(
        "taxi_type",
        *PERIOD_COLUMNS,
        "trip_count",
        "base_fare",
        "per_mile",
        "per_minute",
        "rmse"
    )


def _solve_normal_equations(monthly_stats: DataFrame) -> DataFrame:
    var_miles, var_minutes, cov_miles_minutes = map(
        F.col, ("var_miles", "var_minutes", "together")
    )
    cov_miles_fare = F.col("with_miles")
    cov_minutes_fare = F.col("with_minutes")
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    determinant = F.when(
        determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes, determinant
    )
    rates = {
        "per_mile": (
            cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes
        )
        / determinant,
        "per_minute": (
            cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes
        )
        / determinant,
    }

    per_mile, per_minute = map(F.col, rates)
    mean_metered_fare = per_mile * F.col("mean_miles") + per_minute * F.col(
        "mean_minutes"
    )
    residual_variance = (
        F.col("var_fare") - per_mile * cov_miles_fare - per_minute * cov_minutes_fare
    )
    rmse = F.when(residual_variance < 0, 0.0).otherwise(F.sqrt(residual_variance))
    with_rates = monthly_stats.withColumns(rates)
    return with_rates.withColumns(
        {"base_fare": F.col("mean_fare") - mean_metered_fare, "rmse": rmse}
    )
