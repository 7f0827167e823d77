"""Data quality audits of the raw feeds: rows that cleaning drops and why, and issues it misses."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import (
    all_of,
    all_not_null,
    is_finite,
    is_true,
    union_all,
)
from farelake.functions.measures import percent, share_pct, sum_where
from farelake.functions.money import to_hundredths, round_to_integer
from farelake.functions.wallclock import (
    format_partition_period,
    in_partition_period,
    format_period,
)
from farelake.operators.cleaning import (
    DEFAULT_LIMITS,
    ValidationLimits,
    broken_rules,
    aggregate_duplicates,
    normalize,
    rules,
    union_feeds,
)
from farelake.operators.repeats import flag_possible_duplicates
from farelake.periods import PERIOD_COLUMNS
from farelake.schemas import FEED_PERIOD_COLUMNS, ROUTE_KEY, TRIP_KEY
from farelake.session import shuffles_sized_for
from farelake.sources.storage import materialize

_FILE_KEY = ("taxi_type", *PERIOD_COLUMNS)

PROFILED_COLUMNS = (
    "fare_amount",
    "tip_amount",
    "total_amount",
    "trip_distance",
    "passenger_count",
    "pulocationid",
    "dolocationid",
    "payment_type",
)

# The charges that make up `total_amount`.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
)


def _violated_rule_names(limits: ValidationLimits) -> list[Column]:
    return [
        F.when(is_violated, name) for name, is_violated in broken_rules(limits).items()
    ]


def cleaning_audit(
    df: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count each normalized row under one outcome: duplicate, its first violated rule, or kept."""
    outcome = F.coalesce(*_violated_rule_names(limits), F.lit("kept"))
    outcome_counts = (
        aggregate_duplicates(df, F.count("*").alias("copies"))
        .groupBy(*FEED_PERIOD_COLUMNS, outcome.alias("verdict"))
        .agg(
            F.count("*").alias("trips"), F.sum(F.col("copies") - 1).alias("duplicates")
        )
    )
    outcome_map = F.create_map("verdict", "trips", F.lit("duplicate"), "duplicates")
    return (
        outcome_counts.select(
            *FEED_PERIOD_COLUMNS, F.explode(outcome_map).alias("outcome", "rows")
        )
        .filter(F.col("rows") > 0)
        .groupBy(*FEED_PERIOD_COLUMNS, "outcome")
        .agg(F.sum("rows").alias("row_count"))
        .withColumn("pct_of_raw", share_pct("row_count", FEED_PERIOD_COLUMNS))
    )


def rejected_rows(
    raw_df: DataFrame, feed: str, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return a feed's invalid rows unchanged, with `taxi_type` and a `broken_rules` column."""
    reasons = F.concat_ws(",", *_violated_rule_names(limits))
    return (
        normalize({feed: raw_df.withColumn("original", F.struct("*"))}, "original")
        .filter(~is_true(all_of(rules(limits).values())))
        .select("original.*", "taxi_type", reasons.alias("broken_rules"))
    )


def duplicate_trip_groups(
    df: DataFrame, limits: ValidationLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Report duplicates within each file: the retained row, and whether a valid fare is lost."""
    has_valid_fare = is_true(rules(limits)["fare"])
    groups = aggregate_duplicates(
        df,
        F.count("*").alias("copies"),
        F.count_if(has_valid_fare).alias("valid_fare_copies"),
    )
    null_double = F.lit(None).cast("double")
    return groups.filter(F.col("copies") > 1).select(
        *_FILE_KEY,
        *TRIP_KEY,
        "copies",
        F.nanvl("fare_amount", null_double).alias("kept_fare"),
        F.nanvl("tip_amount", null_double).alias("kept_tip"),
        "valid_fare_copies",
        ((F.col("valid_fare_copies") > 0) & ~has_valid_fare).alias("loses_valid_fare"),
    )


def cross_file_repeats(df: DataFrame) -> DataFrame:
    """Find trips duplicated across files, in one feed or both, which per-file deduplication misses.

    A unique row cannot span files, so only possible duplicates are aggregated.
    """
    with shuffles_sized_for(df):
        return materialize(
            flag_possible_duplicates(df.filter(all_not_null(TRIP_KEY)), TRIP_KEY)
            .filter("may_repeat")
            .groupBy(*TRIP_KEY, *_FILE_KEY)
            .agg(F.count("*").alias("rows"))
            .groupBy(*TRIP_KEY)
            .agg(
                F.count("*").alias("file_count"),
                F.sum("rows").alias("row_count"),
                (F.min("taxi_type") != F.max("taxi_type")).alias("in_both_feeds"),
                F.min(format_partition_period()).alias("first_period"),
                F.max(format_partition_period()).alias("last_period"),
            )
            .filter(F.col("file_count") > 1)
        )


def misfiled_trips(df: DataFrame) -> DataFrame:
    """Count rows whose pickup month is before ("late") or after ("early") their file's month."""
    direction = F.when(F.col("pickup_period") < F.col("file_period"), "late").otherwise(
        "early"
    )
    return (
        df.filter(~in_partition_period("pickup_datetime"))
        .withColumn("file_period", format_partition_period())
        .withColumn("pickup_period", format_period("pickup_datetime"))
        .groupBy(
            "taxi_type", "file_period", "pickup_period", direction.alias("direction")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
    )


def feed_day_coverage(
    feeds: Mapping[str, DataFrame], min_volume_ratio: float = 0.25
) -> DataFrame:
    """Report missing or low-volume days in each file's month, which indicate a truncated delivery.

    A "thin" day has pickups, but fewer than `min_volume_ratio` times `usual_rows`. That baseline is
    the 90th percentile of the file's daily counts or, if greater, the lower such percentile of the
    feed's adjacent files. This keeps a mostly low-volume file from setting its own baseline.
    """
    day = F.when(in_partition_period("pickup_datetime"), F.to_date("pickup_datetime"))
    in_month = F.col("day").isNotNull()
    feed_window = Window.partitionBy("taxi_type").orderBy(*PERIOD_COLUMNS)
    adjacent_baseline = F.least(
        F.lag("busy").over(feed_window), F.lead("busy").over(feed_window)
    )
    first_day = F.concat(format_partition_period(), F.lit("-01")).try_cast("date")
    row_count = F.zeroifnull(F.try_element_at("pickups", "day"))
    return (
        union_feeds(feeds, day.alias("day"))
        .groupBy(*_FILE_KEY, "day")
        .count()
        .groupBy(*_FILE_KEY)
        .agg(
            F.percentile(F.when(in_month, F.col("count")), 0.9).alias("busy"),
            F.collect_list(F.when(in_month, F.struct("day", "count"))).alias("days"),
        )
        .withColumn("usual_rows", F.greatest("busy", adjacent_baseline))
        .withColumn("pickups", F.map_from_entries("days"))
        .withColumn("day", F.explode(F.sequence(first_day, F.last_day(first_day))))
        .filter(
            (row_count == 0)
            | (row_count < F.round(min_volume_ratio * F.col("usual_rows"), 6))
        )
        .select(*_FILE_KEY, "day", row_count.alias("row_count"), "usual_rows")
        .withColumn(
            "finding", F.when(F.col("row_count") == 0, "missing").otherwise("thin")
        )
    )


def raw_feed_profile(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-file counts, range and mean for each numeric column used in cleaning.

    All statistics, including the exact distinct count, come from a single value histogram that is
    aggregated map-side before the shuffle.
    """
    numeric_values = F.array(
        *(F.col(name).try_cast("double") for name in PROFILED_COLUMNS)
    )
    histogram = union_all(
        raw_df.select(
            *PERIOD_COLUMNS, F.posexplode(numeric_values).alias("index", "number")
        )
        .groupBy(
            *PERIOD_COLUMNS,
            "index",
            F.when(is_finite("number"), F.col("number")).alias("value"),
        )
        .agg(F.count("*").alias("rows"), F.lit(feed).alias("taxi_type"))
        for feed, raw_df in feeds.items()
    ).withColumn("column_name", F.get(F.lit(list(PROFILED_COLUMNS)), "index"))
    value, frequency = F.col("value"), F.col("rows")
    return histogram.groupBy(*_FILE_KEY, "column_name").agg(
        F.sum(frequency).alias("row_count"),
        sum_where(value.isNull(), frequency).alias("missing_count"),
        sum_where(value == 0, frequency).alias("zero_count"),
        sum_where(value < 0, frequency).alias("negative_count"),
        F.count(value).alias("distinct_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.try_divide(
            F.sum(value * frequency), sum_where(value.isNotNull(), frequency)
        ).alias("mean_value"),
    )


def zone_lookup_misses(feeds: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Find pickup and dropoff location IDs that are missing from the zone lookup table."""
    group_cols = ("taxi_type", "trip_end")
    return (
        union_feeds(
            feeds,
            F.col(ROUTE_KEY[0]).alias("pickup"),
            F.col(ROUTE_KEY[1]).alias("dropoff"),
        )
        .unpivot("taxi_type", ["pickup", "dropoff"], "trip_end", "location_id")
        .groupBy(*group_cols, "location_id")
        .agg(F.count("*").alias("row_count"))
        .withColumn("pct_of_feed", share_pct("row_count", group_cols))
        .filter(F.col("location_id").isNotNull())
        .join(zones, "location_id", "left_anti")
        .select(*group_cols, "location_id", "row_count", "pct_of_feed")
    )


def charge_reconciliation(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile `total_amount` against the sum of the itemized charges, per file and meter vendor.

    Null charges count as 0. Rows with a null total, NaN or infinity are reported as unchecked.
    """
    itemized_cents = sum(
        F.coalesce(to_hundredths(name), F.lit(0.0)) for name in CHARGE_COLUMNS
    )
    diff_cents = round_to_integer(to_hundredths("total_amount") - itemized_cents)
    discrepancy = F.when(is_finite("cents"), F.col("cents"))
    return (
        union_feeds(feeds, "vendorid", diff_cents.alias("cents"))
        .groupBy(*_FILE_KEY, "vendorid")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(discrepancy.isNull()).alias("unchecked_rows"),
            F.count_if(discrepancy > 0).alias("over_rows"),
            F.count_if(discrepancy < 0).alias("under_rows"),
            F.coalesce(F.sum(F.abs(discrepancy)) / 100, F.lit(0.0)).alias(
                "absolute_gap"
            ),
        )
    )


def fhv_base_reporting(fhv_df: DataFrame) -> DataFrame:
    """Report trip volume and the missing pickup zone rate per for-hire base and file.

    Base licence numbers are trimmed and upper-cased for grouping. Non-ASCII letters are unchanged.
    """
    base_number = F.translate(
        F.trim("dispatching_base_num"), ascii_lowercase, ascii_uppercase
    )
    daily_counts = fhv_df.groupBy(
        F.nullif(base_number, F.lit("")).alias("base_number"),
        *PERIOD_COLUMNS,
        F.to_date("pickup_datetime").alias("day"),
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("sr_flag") == 1).alias("shared"),
        F.count_if(F.col("pulocationid").isNull()).alias("unlocated"),
    )
    return daily_counts.groupBy("base_number", *PERIOD_COLUMNS).agg(
        F.sum("rows").alias("row_count"),
        F.count("day").alias("active_days"),
        F.sum("shared").alias("shared_rides"),
        percent(F.sum("unlocated"), F.sum("rows")).alias("missing_pickup_pct"),
    )
