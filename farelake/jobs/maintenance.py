"""Silver table maintenance without the raw files: compaction, and reapplying the current rules."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import is_true, create_literal_df
from farelake.jobs.silver import partition_totals, trips_table
from farelake.operators.cleaning import (
    DEDUP_KEY,
    DEFAULT_LIMITS,
    ValidationLimits,
    broken_rules,
    deduplicate,
    derived_columns,
)
from farelake.operators.repeats import flag_possible_duplicates
from farelake.operators.zones import ZONE_NAME_COLUMNS, with_zone_names
from farelake.periods import PERIOD_COLUMNS, Period, in_periods, list_periods
from farelake.schemas import (
    BIGINT,
    FEED_PERIOD_COLUMNS,
    METERED_FEEDS,
    SILVER_TRIPS_SCHEMA,
    STRING,
    schema_of,
)
from farelake.session import shuffles_sized_for
from farelake.sources import storage
from farelake.sources.partitioned import FILE_BYTES, PartitionedTable

_FILE_COUNTS_SCHEMA = schema_of(
    **dict.fromkeys(FEED_PERIOD_COLUMNS, STRING),
    files_before=BIGINT,
    files_after=BIGINT
)
_VERSIONS_SCHEMA = schema_of(year=STRING, month=STRING, edition=STRING)
_REMOVED_ROWS_SCHEMA = schema_of(
    **{field.name: field.dataType for field in SILVER_TRIPS_SCHEMA},
    reason=STRING,
    edition=STRING
)


def compact(
    spark: SparkSession,
    silver: str,
    periods: Collection[Period],
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Compact the periods' small files into files of about `file_bytes`, leaving rows unchanged.

    Returns each partition's file counts before and after, and its final row count and total fare.
    """
    table = trips_table(spark, silver)
    table.recover()
    sizes_before = table.file_sizes(periods)
    table.compact(periods, file_bytes, order=["pickup_datetime"])
    sizes_after = table.file_sizes(periods)
    file_counts = [
        (*key, len(sizes), len(sizes_after[key])) for key, sizes in sizes_before.items()
    ]
    file_counts_df = create_literal_df(spark, file_counts, _FILE_COUNTS_SCHEMA)
    return file_counts_df.join(
        partition_totals(table.read(periods)), list(FEED_PERIOD_COLUMNS)
    )


def removed_trips(spark: SparkSession, quarantine: str) -> PartitionedTable:
    """Return the table of silver rows removed by repairs, as stored, each with its `reason`.

    `edition` is the version of the period's files at repair time. Retrying an interrupted repair
    therefore overwrites its own output, while repairing a period that has since changed appends.
    """
    return PartitionedTable(
        spark, quarantine, _REMOVED_ROWS_SCHEMA, (*PERIOD_COLUMNS, "edition")
    )


def _rejection_reason(limits: ValidationLimits) -> Column:
    """Return the comma-separated rules that a stored row violates, or an empty string if none."""
    violations = {
        "feed": ~is_true(F.col("taxi_type").isin(*METERED_FEEDS))
    } | broken_rules(limits)
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in violations.items())
    )


def _split_retained_and_removed(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows with a `reason` column into retained rows and removed (duplicate or invalid) rows.

    A valid trip with no duplicates is retained regardless of other rows, so it is not shuffled.
    """
    flagged_df = flag_possible_duplicates(df, DEDUP_KEY)
    is_candidate = F.col("may_repeat") | (F.col("reason") != "")
    # Join on a unique row id, so that a heavily duplicated trip does not skew a single task.
    row_id = F.monotonically_increasing_id()
    candidates_df = storage.materialize(
        flagged_df.filter(is_candidate).withColumn("place", row_id)
    )
    deduped_df = storage.materialize(deduplicate(candidates_df))
    duplicates_df = candidates_df.join(deduped_df.select("place"), "place", "left_anti")
    removed_df = deduped_df.filter("reason <> ''").unionByName(
        duplicates_df.withColumn("reason", F.lit("repeat"))
    )
    retained_df = flagged_df.filter(~is_candidate).unionByName(
        deduped_df.filter("reason = ''").drop("place")
    )
    return retained_df, removed_df


def _recompute_derived_columns(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Recompute valid trips' derived columns and zone names, flagging changes in `is_corrected`."""
    row_struct = F.struct(*SILVER_TRIPS_SCHEMA.names)
    derived_df = trips.withColumn("stored", row_struct).withColumns(derived_columns())
    enriched_df = with_zone_names(derived_df.drop(*ZONE_NAME_COLUMNS), zones)
    return enriched_df.withColumn("is_corrected", F.col("stored") != row_struct)


def repair(
    spark: SparkSession,
    silver: str,
    periods: Collection[Period],
    zones: DataFrame,
    quarantine: str,
    limits: ValidationLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Reapply the current rules to stored periods without their raw files, and return their trips.

    Duplicate and invalid trips move to `removed_trips`. The rest have their derived columns and
    zone names recomputed. A period that needs no changes is not rewritten. Removed rows are written
    before the table is modified, so an interrupted run loses no data.
    """
    table = trips_table(spark, silver)
    table.recover()
    if not any(table.file_sizes(periods).values()):
        return table.no_rows()

    trips_df = table.read(periods).withColumn("reason", _rejection_reason(limits))
    versions = {
        (*period, storage.edition(spark, [table.folder(period)])) for period in periods
    }
    removed_table = removed_trips(spark, quarantine)
    with shuffles_sized_for(trips_df):
        retained_df, removed_df = _split_retained_and_removed(trips_df)
        removed_table.store(
            removed_df.join(
                create_literal_df(spark, versions, _VERSIONS_SCHEMA),
                list(PERIOD_COLUMNS),
            )
        )

    stale_periods = list_periods(removed_table.read(versions))
    other_periods_df = _recompute_derived_columns(
        trips_df.filter(~in_periods(stale_periods)).filter("reason = ''"), zones
    )
    stale_periods += list_periods(other_periods_df.filter("is_corrected"))
    table.rewrite(
        stale_periods,
        _recompute_derived_columns(
            retained_df.filter(in_periods(stale_periods)), zones
        ),
    )
    return table.read(periods)
