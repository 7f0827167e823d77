"""In-place corrections to silver trips. Only affected partitions are rewritten."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import all_of, nulls_last
from farelake.functions.measures import row_number_in_group
from farelake.functions.trips import tip_pct
from farelake.functions.wallclock import (
    format_partition_period,
    format_month,
    format_period,
    format_year,
)
from farelake.jobs.silver import partition_totals
from farelake.operators.cleaning import (
    DEFAULT_LIMITS,
    DEDUP_ORDER,
    ValidationLimits,
    enrich,
    rules,
)
from farelake.operators.zones import ZONE_NAME_COLUMNS, with_zone_names
from farelake.schemas import FEED_PERIOD_COLUMNS, TRIP_KEY
from farelake.sources.partitioned import PartitionedTable
from farelake.sources.storage import materialize, materialize_with_metrics

_MERGE_KEY = [*TRIP_KEY, "taxi_type"]
_AMOUNT_COLUMNS = ("fare_amount", "tip_amount", "total_amount", "tip_pct")


def get_late_trips(
    normalized: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return valid trips from a later month's file, with `year` and `month` set from the pickup.

    Deduplicates by merge key, preferring the latest file and then the lowest fare.
    """
    is_late = format_period("pickup_datetime") < format_partition_period()
    conditions = rules(limits) | {"period": is_late}
    newest_first = [F.desc("year"), F.desc("month"), *nulls_last(*DEDUP_ORDER)]
    return (
        normalized.filter(all_of(conditions.values()))
        .withColumn("version", row_number_in_group(_MERGE_KEY, newest_first))
        .filter(F.col("version") == 1)
        .drop("version")
        .withColumns(
            {
                "year": format_year("pickup_datetime"),
                "month": format_month("pickup_datetime"),
            }
        )
    )


def _apply_late_amounts(trips: DataFrame, late_trips: DataFrame) -> DataFrame:
    """Update each trip's amounts from its late-arriving version, if there is one."""
    updates = late_trips.withColumn("tip_pct", tip_pct()).select(
        *_MERGE_KEY, F.struct(*_AMOUNT_COLUMNS).alias("late")
    )
    amounts = F.coalesce("late", F.struct(*_AMOUNT_COLUMNS))
    joined = trips.join(updates, _MERGE_KEY, "left")
    return joined.withColumns({name: amounts[name] for name in _AMOUNT_COLUMNS})


def merge_late_trips(
    table: PartitionedTable,
    normalized: DataFrame,
    zones: DataFrame,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Upsert late-arriving trips (see `get_late_trips`), which a monthly load would discard.

    Updates the amounts of every matching row, in any partition, and appends unmatched trips.
    Returns the row, insert and update counts and the total fare per partition after the merge.
    """
    table.recover()
    pickup_month = format_period("pickup_datetime")
    late_trips, metrics = materialize_with_metrics(
        get_late_trips(normalized, limits), months=F.collect_set(pickup_month)
    )
    matches = materialize(
        table.read()
        .filter(pickup_month.isin(list(metrics["months"])))
        .join(late_trips, _MERGE_KEY, "left_semi")
        .select(*TRIP_KEY, *FEED_PERIOD_COLUMNS)
    )
    inserts = late_trips.join(
        matches.select(_MERGE_KEY).distinct(), _MERGE_KEY, "left_anti"
    )

    affected_partitions = table.partitions_of(matches)
    table.rewrite(
        affected_partitions,
        _apply_late_amounts(table.read(affected_partitions), late_trips),
    )
    table.append(table.gathered(enrich(inserts, zones)))

    change_counts = (
        inserts.select(
            *FEED_PERIOD_COLUMNS, F.lit(1).alias("inserted"), F.lit(0).alias("updated")
        )
        .union(matches.select(*FEED_PERIOD_COLUMNS, F.lit(0), F.lit(1)))
        .groupBy(*FEED_PERIOD_COLUMNS)
        .agg(
            F.sum("inserted").alias("inserted_rows"),
            F.sum("updated").alias("updated_rows"),
        )
    )
    return (
        partition_totals(table.read())
        .join(change_counts, list(FEED_PERIOD_COLUMNS), "left")
        .fillna(0, ["inserted_rows", "updated_rows"])
        .select(
            *FEED_PERIOD_COLUMNS,
            "row_count",
            "inserted_rows",
            "updated_rows",
            "total_fare"
        )
    )


def relabel_zones(table: PartitionedTable, zones: DataFrame) -> DataFrame:
    """Update the borough and zone names of stored trips from the current zone lookup.

    Returns the counts of rows, changed rows and distinct pickup zones per partition afterwards.
    """

    def refresh_zone_names(trips: DataFrame) -> DataFrame:
        trips_without_names = trips.withColumn(
            "old_names", F.struct(*ZONE_NAME_COLUMNS)
        ).drop(*ZONE_NAME_COLUMNS)
        return with_zone_names(trips_without_names, zones)

    table.recover()
    change_counts = materialize(
        refresh_zone_names(table.read())
        .filter(F.col("old_names") != F.struct(*ZONE_NAME_COLUMNS))
        .groupBy(*FEED_PERIOD_COLUMNS)
        .agg(F.count("*").alias("changed_rows"))
    )
    affected_partitions = table.partitions_of(change_counts)
    table.rewrite(
        affected_partitions, refresh_zone_names(table.read(affected_partitions))
    )

    return (
        table.read()
        .groupBy(*FEED_PERIOD_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("pickup_zone").alias("pickup_zones"),
        )
        .join(change_counts, list(FEED_PERIOD_COLUMNS), "left")
        .fillna(0, "changed_rows")
        .select(*FEED_PERIOD_COLUMNS, "row_count", "changed_rows", "pickup_zones")
    )
