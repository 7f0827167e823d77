"""Reconcile the silver table against the raw files and the current cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import is_true, alias_columns
from farelake.functions.measures import sum_where
from farelake.functions.money import to_hundredths
from farelake.operators.cleaning import (
    DEDUP_KEY,
    DEFAULT_LIMITS,
    ValidationLimits,
    broken_rules,
    derived_columns,
)
from farelake.schemas import FEED_PERIOD_COLUMNS, SILVER_TRIPS_SCHEMA


def reload_preview(stored_trips: DataFrame, reloaded_trips: DataFrame) -> DataFrame:
    """Summarize, per partition, the changes from replacing `stored_trips` with `reloaded_trips`.

    A trip counts as changed if any of its stored rows differs in any column, including derived
    columns and zone names. `dropped_copies` counts stored duplicates beyond each trip's first row.
    The inputs are unioned and grouped by the deduplication key rather than joined, so map-side
    aggregation collapses duplicates before the shuffle.
    """
    is_new = F.col("is_new")
    columns = SILVER_TRIPS_SCHEMA.names
    combined_trips = stored_trips.select(*columns, F.lit(False).alias("is_new")).union(
        reloaded_trips.select(*columns, F.lit(True))
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    fare_cents = to_hundredths("fare_amount")
    trip_diffs = combined_trips.groupBy(*DEDUP_KEY).agg(
        F.count_if(~is_new).alias("copies"),
        F.bool_or(is_new).alias("stays"),
        (F.min(row_hash) != F.max(row_hash)).alias("differs"),
        F.sum(F.when(is_new, fare_cents).otherwise(-fare_cents)).alias("cents"),
    )
    in_stored = F.col("copies") > 0
    in_reloaded = F.col("stays")
    is_changed = F.col("differs")
    return trip_diffs.groupBy(*FEED_PERIOD_COLUMNS).agg(
        F.count_if(~in_stored).alias("added_trips"),
        F.count_if(~in_reloaded).alias("removed_trips"),
        F.count_if(in_stored & in_reloaded & is_changed).alias("changed_trips"),
        F.count_if(in_stored & in_reloaded & ~is_changed).alias("unchanged_trips"),
        sum_where(in_stored, F.col("copies") - 1).alias("dropped_copies"),
        (F.sum("cents") / 100).alias("fare_change"),
    )


def rule_audit(
    trips: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count stored rows that do not match the current rules, by silver partition and finding.

    A finding is a cleaning rule violation or a derived column that differs from its recomputed
    value. A difference of 0.01 in the tip rate is tolerated as rounding error.
    """
    findings = {
        f"breaks_{name}": condition for name, condition in broken_rules(limits).items()
    }
    for name, expected in derived_columns().items():
        abs_diff = F.abs(F.col(name).cast("double") - expected.cast("double"))
        findings[f"stale_{name}"] = ~(
            F.col(name).eqNullSafe(expected) | is_true(abs_diff < 0.015)
        )
    finding_counts = alias_columns(
        {finding: F.count_if(finding) for finding in findings}
    )
    return (
        trips.select(*FEED_PERIOD_COLUMNS, *alias_columns(findings))
        .groupBy(*FEED_PERIOD_COLUMNS)
        .agg(F.count("*").alias("partition_rows"), *finding_counts)
        .unpivot(
            [*FEED_PERIOD_COLUMNS, "partition_rows"],
            list(findings),
            "finding",
            "row_count",
        )
        .filter(F.col("row_count") > 0)
        .select(*FEED_PERIOD_COLUMNS, "finding", "row_count", "partition_rows")
    )
