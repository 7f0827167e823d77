"""The 27 data quality tests on staged trips and marts, and reconciliation of demand mart totals.

All tests on a table are evaluated in a single pass. Violations are reported, never raised: cleaning
retains some rows that fail these tests, such as negative tips, so the caller decides what to do.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import any_of, is_true, union_all
from farelake.functions.trips import OTHER_PAYMENT, PAYMENT_LABELS
from farelake.operators import marts
from farelake.operators.staging import STAGING_VIEW
from farelake.periods import PERIOD_COLUMNS
from farelake.schemas import METERED_FEEDS


class DataTest(NamedTuple):
    """A SQL predicate on a column. A false result is a violation; a null result is not."""

    kind: str
    column: str
    condition: str

    def violated(self) -> Column:
        """Return a predicate that is true for rows that violate the test."""
        return ~F.expr(self.condition)


def not_null(column: str) -> DataTest:
    """Test that the column is not null."""
    return DataTest("not_null", column, f"{column} IS NOT NULL")


def accepted_values(column: str, values: Iterable[str | int]) -> DataTest:
    """Test that the column's value is in `values`."""
    return DataTest(
        "accepted_values", column, f"{column} IN ({', '.join(map(repr, values))})"
    )


def expression(column: str, comparison: str) -> DataTest:
    """Test that the column satisfies a comparison such as ">= 0"."""
    return DataTest("expression", column, f"{column} {comparison}")


def assertion(column: str, condition: str) -> DataTest:
    """Test a business rule on the column. The condition may reference other columns."""
    return DataTest("assertion", column, condition)


TRIP_ASSERTIONS = {
    "min_fare": assertion(
        "fare_amount", f"fare_amount >= 3 OR taxi_type NOT IN {METERED_FEEDS}"
    ),
    "valid_duration": assertion(
        "trip_duration_mins", "trip_duration_mins BETWEEN 1 AND 240"
    ),
    "valid_tip_pct": assertion("tip_pct", "tip_pct >= 0"),
}

STAGING_TESTS = (
    not_null("taxi_type"),
    not_null("pickup_datetime"),
    not_null("fare_amount"),
    not_null("trip_distance_miles"),
    not_null("pickup_location_id"),
    accepted_values("taxi_type", METERED_FEEDS),
    accepted_values("payment_type", PAYMENT_LABELS),
    expression("fare_amount", ">= 3"),
    expression("trip_distance_miles", "> 0"),
    expression("pickup_location_id", "BETWEEN 1 AND 263"),
    *TRIP_ASSERTIONS.values(),
)

MART_TESTS = {
    marts.DEMAND_MART: (
        not_null("trip_count"),
        not_null("avg_fare"),
        not_null("pickup_hour"),
        expression("trip_count", "> 0"),
        expression("avg_fare", ">= 3"),
        expression("pickup_hour", "BETWEEN 0 AND 23"),
    ),
    marts.FARE_MART: (
        expression("avg_tip_pct", ">= 0"),
        expression("pct_trips_with_tip", "BETWEEN 0 AND 100"),
    ),
    marts.PAYMENT_MART: (
        not_null("payment_label"),
        accepted_values("payment_label", [*PAYMENT_LABELS.values(), OTHER_PAYMENT]),
        expression("payment_share_pct", "BETWEEN 0 AND 100"),
    ),
    marts.FLOW_MART: (
        not_null("trip_count"),
        not_null("is_cross_borough"),
        expression("trip_count", "> 0"),
    ),
}

# Columns that help locate a failing row, included when present in its table.
_CONTEXT_COLUMNS = (
    *PERIOD_COLUMNS,
    "taxi_type",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_borough",
    "pickup_zone",
    "dropoff_borough",
    "pickup_hour",
    "pickup_day_of_week",
    "is_weekend",
    "is_rush_hour",
    "payment_type",
)


def count_violations(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per test: test_kind, column_name, rows_tested, violations and passed."""
    results = (
        F.struct(
            F.lit(test.kind).alias("test_kind"),
            F.lit(test.column).alias("column_name"),
            F.count("*").alias("rows_tested"),
            F.count_if(test.violated()).alias("violations"),
        )
        for test in tests
    )
    summary = df.agg(F.array(*results).alias("results")).select(F.inline("results"))
    return summary.withColumn("passed", F.col("violations") == 0)


def check_staging(staged: DataFrame) -> DataFrame:
    """Return the results of the 13 tests on staged trips."""
    return count_violations(staged, STAGING_TESTS)


def check_marts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return test results for `tables`, keyed by mart name. The four marts have 14 tests in total."""
    return union_all(
        count_violations(df, MART_TESTS[name]).select(F.lit(name).alias("mart"), "*")
        for name, df in tables.items()
    )


def find_violations(df: DataFrame, tests: Sequence[DataTest]) -> DataFrame:
    """Return one row per input row and failed test, with the tested value, in a single pass."""
    dtypes = dict(df.dtypes)

    def build_violation(test: DataTest) -> Column:
        text_sql = test.column if dtypes[test.column] == "string" else "NULL"
        number_sql = (
            test.column
            if dtypes[test.column] in ("int", "bigint", "double")
            else "NULL"
        )
        details = F.struct(
            F.lit(test.kind).alias("test_kind"),
            F.lit(test.column).alias("column_name"),
            F.expr(f"string({text_sql})").alias("offending_text"),
            F.expr(f"double({number_sql})").alias("offending_number"),
        )
        return F.when(test.violated(), details)

    violations = F.inline(F.array_compact(F.array(*map(build_violation, tests))))
    invalid_rows = df.filter(any_of(test.violated() for test in tests))
    return invalid_rows.select(
        violations, *(name for name in _CONTEXT_COLUMNS if name in dtypes)
    )


def find_all_violations(
    staged: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the `find_violations` results for staged trips and `tables`, keyed by mart name."""
    violations = find_violations(staged, STAGING_TESTS).select(
        F.lit(STAGING_VIEW).alias("table_name"), "*"
    )
    for name, df in tables.items():
        mart_violations = find_violations(df, MART_TESTS[name]).withColumn(
            "table_name", F.lit(name)
        )
        violations = violations.unionByName(mart_violations, allowMissingColumns=True)
    return violations


def failing_trips(staged: DataFrame) -> DataFrame:
    """Return one row per staged trip and failed assertion, with the offending value."""
    results = (
        F.struct(
            F.lit(name).alias("test_name"),
            F.col(test.column).alias("offending_value"),
            test.violated().alias("violated"),
        )
        for name, test in TRIP_ASSERTIONS.items()
    )
    trip_columns = (
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_location_id",
        "dropoff_location_id",
    )
    return (
        staged.filter(any_of(test.violated() for test in TRIP_ASSERTIONS.values()))
        .select("*", F.inline(F.array(*results)))
        .filter("violated")
        .select(
            "test_name", "taxi_type", *PERIOD_COLUMNS, *trip_columns, "offending_value"
        )
    )


def validate_demand(
    demand_mart: DataFrame, staged: DataFrame, periods: DataFrame
) -> DataFrame:
    """Check, for each period, that the mart has rows and its trip total matches staging."""
    actual = demand_mart.groupBy(*PERIOD_COLUMNS).agg(
        F.count("*").alias("row_count"), F.sum("trip_count").alias("total_trips")
    )
    expected = staged.groupBy(*PERIOD_COLUMNS).agg(F.count("*").alias("staged_trips"))
    return (
        periods.join(actual, list(PERIOD_COLUMNS), "left")
        .join(expected, list(PERIOD_COLUMNS), "left")
        .fillna(0, ["row_count", "staged_trips"])
        .withColumn("is_valid", is_true(F.col("total_trips") == F.col("staged_trips")))
    )
