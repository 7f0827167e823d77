"""Fare and payment analytics. All functions take paid trips from the silver table.

Order statistics are exact without sorting individual trips: trips are pre-aggregated by distinct
fare, which limits each group to one row per cent in its fare range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import is_finite, is_true, alias_columns
from farelake.functions.measures import (
    group_total,
    percent,
    running_total,
    share_pct,
    population_stddev,
    sum_where,
    z_score,
)
from farelake.functions.money import (
    exact_mean,
    exact_sum,
    exact_sum_or_zero,
    to_hundredths,
)
from farelake.functions.trips import CARD, CASH, paid_by_card_or_cash
from farelake.operators.demand import count_trips
from farelake.periods import PERIOD_COLUMNS
from farelake.schemas import ROUTE_KEY
from farelake.sources.storage import materialize


def revenue_change_bridge(trips: DataFrame) -> DataFrame:
    """Decompose each feed's fare revenue change since its previous month with trips.

    The volume effect is the change in trip count times the previous mean fare. The price effect is
    revenue above each route's previous mean fare, for routes present in both months. The mix effect
    is the residual: shifts between low- and high-fare routes, including added and dropped routes.
    """
    period_window = Window.partitionBy("taxi_type").orderBy(*PERIOD_COLUMNS)
    route_window = Window.partitionBy("taxi_type", *ROUTE_KEY).orderBy("step")
    count = F.col("trip_count")
    cents = F.col("cents")
    previous = F.col("before")
    is_matched = previous["step"] == F.col("step") - 1
    price_effect_cents = cents - count * previous["cents"] / previous["trip_count"]
    previous_trips = F.col("previous_trips")
    previous_revenue = F.col("previous_revenue")
    volume_effect = (count - previous_trips) * previous_revenue / previous_trips
    mix_effect = (
        F.col("revenue") - previous_revenue - volume_effect - F.col("price_effect")
    )
    return (
        trips.groupBy("taxi_type", *PERIOD_COLUMNS, *ROUTE_KEY)
        .agg(
            F.count("*").alias("trip_count"),
            F.sum(to_hundredths("fare_amount")).alias("cents"),
        )
        .withColumn("step", F.dense_rank().over(period_window))
        .withColumn("before", F.lag(F.struct("step", count, cents)).over(route_window))
        .groupBy("taxi_type", *PERIOD_COLUMNS)
        .agg(
            F.sum(count).alias("trip_count"),
            sum_where(is_matched, count).alias("matched_trips"),
            (F.sum(cents) / 100).alias("revenue"),
            (sum_where(is_matched, price_effect_cents) / 100).alias("price_effect"),
        )
        .withColumn("previous_trips", F.lag(count).over(period_window))
        .withColumn("previous_revenue", F.lag("revenue").over(period_window))
        .filter(previous_trips.isNotNull())
        .select(
            "taxi_type",
            *PERIOD_COLUMNS,
            count,
            previous_trips,
            "matched_trips",
            "revenue",
            previous_revenue,
            volume_effect.alias("volume_effect"),
            "price_effect",
            mix_effect.alias("mix_effect"),
        )
    )


def revenue_rollup(trips: DataFrame) -> DataFrame:
    """Roll up monthly revenue and per-trip means at three grains: zone, borough and city."""
    zone_key = ("pickup_borough", "pickup_zone")
    zone_totals = trips.groupBy(*PERIOD_COLUMNS, *zone_key).agg(
        F.count("*").alias("trips"),
        exact_sum("fare_amount").alias("fares"),
        exact_sum_or_zero("tip_amount").alias("tips"),
        exact_sum("trip_distance").alias("miles"),
    )
    grouping_sets = [[*PERIOD_COLUMNS, *zone_key[:depth]] for depth in (2, 1, 0)]
    grain = (
        F.when(F.grouping("pickup_borough") == 1, "city")
        .when(F.grouping("pickup_zone") == 1, "borough")
        .otherwise("zone")
    )
    measures = {
        "trip_count": F.sum("trips"),
        "total_fare": exact_sum("fares"),
        "total_tips": exact_sum("tips"),
        "avg_fare": exact_sum("fares") / F.sum("trips"),
        "fare_per_mile": F.try_divide(exact_sum("fares"), exact_sum("miles")),
    }
    return (
        zone_totals.groupingSets(grouping_sets, *PERIOD_COLUMNS, *zone_key)
        .agg(grain.alias("grain"), *alias_columns(measures))
        .select(*PERIOD_COLUMNS, "grain", *zone_key, *measures)
    )


def fare_percentiles(
    trips: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Compute exact, linearly interpolated fare percentiles per borough, feed and month."""
    group_key = ("pickup_borough", "taxi_type", *PERIOD_COLUMNS)
    fare_counts = count_trips(trips, *group_key, "fare_amount").withColumns(
        {
            "trips_so_far": running_total("trip_count", group_key, ["fare_amount"]),
            "trip_count": group_total("trip_count", group_key),
        }
    )

    def get_fare_at(index: Column) -> Column:
        return F.min(F.when(F.col("trips_so_far") > index, F.col("fare_amount")))

    def compute_percentile(rank: int) -> Column:
        index = (F.col("trip_count") - 1) * rank / 100
        lower = get_fare_at(F.floor(index))
        upper = get_fare_at(F.ceil(index))
        interpolated = lower + (upper - lower) * (index - F.floor(index))
        return (
            F.when(lower == upper, lower).otherwise(interpolated).alias(f"fare_p{rank}")
        )

    return fare_counts.groupBy(*group_key, "trip_count").agg(
        *map(compute_percentile, percentiles)
    )


def period_fare_drift(
    trips: DataFrame, bin_width: float = 5.0, num_bins: int = 21
) -> DataFrame:
    """Compute each feed's fare population stability index (PSI) against its prior month with trips.

    The last bin is open-ended, and add-one smoothing prevents empty bins. By convention,
    a PSI above 0.25 indicates distribution drift.
    """
    feed_period_key = ("taxi_type", *PERIOD_COLUMNS)
    fare_bin = F.least(
        F.floor(F.col("fare_amount") / bin_width), F.lit(num_bins - 1)
    ).cast("int")
    histograms = (
        count_trips(trips, *feed_period_key, fare_bin.alias("bin"))
        .groupBy(*feed_period_key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "trip_count"))).alias(
                "histogram"
            ),
            F.sum("trip_count").alias("trip_count"),
        )
    )

    def compute_smoothed_share(bin_index: Column) -> Column:
        count = F.coalesce(F.try_element_at("histogram", bin_index), F.lit(0))
        return (count + 1) / (F.col("trip_count") + num_bins)

    period_window = Window.partitionBy("taxi_type").orderBy(*PERIOD_COLUMNS)
    psi_terms = F.zip_with(
        "shares", "previous_shares", lambda p, q: (p - q) * F.log(p / q)
    )
    return (
        histograms.withColumn(
            "shares", F.transform(F.lit(list(range(num_bins))), compute_smoothed_share)
        )
        .withColumn("previous_shares", F.lag("shares").over(period_window))
        .select(
            *feed_period_key,
            "trip_count",
            F.lag("trip_count").over(period_window).alias("previous_trips"),
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x).alias(
                "stability_index"
            ),
        )
    )


def tip_rate_histogram(
    trips: DataFrame, bin_width: int = 5, last_bin: int = 50
) -> DataFrame:
    """Build a card tip rate histogram per borough and time segment. Cash tips are not recorded."""
    segment_key = ("pickup_borough", "is_rush_hour")
    bin_start = F.floor(F.least("tip_pct", F.lit(last_bin)) / bin_width) * bin_width
    card_trips = trips.filter((F.col("payment_type") == CARD) & (F.col("tip_pct") >= 0))
    cumulative_trips = running_total("trip_count", segment_key, ["bin_start"])
    return count_trips(
        card_trips, *segment_key, bin_start.cast("int").alias("bin_start")
    ).withColumns(
        {
            "share_pct": share_pct("trip_count", segment_key),
            "cumulative_pct": percent(
                cumulative_trips, group_total("trip_count", segment_key)
            ),
        }
    )


def cashless_month_change(trips: DataFrame) -> DataFrame:
    """Compute the card share per borough, feed and month, and its change in percentage points."""
    market_key = ("pickup_borough", "taxi_type")
    period_window = Window.partitionBy(*market_key).orderBy(*PERIOD_COLUMNS)
    card_count, cash_count = (
        F.count_if(F.col("payment_type") == code) for code in (CARD, CASH)
    )
    share = F.col("card_share_pct")
    return (
        trips.filter(paid_by_card_or_cash())
        .groupBy(*market_key, *PERIOD_COLUMNS)
        .agg(
            card_count.alias("card_trips"),
            cash_count.alias("cash_trips"),
            percent(card_count, card_count + cash_count).alias("card_share_pct"),
        )
        .withColumn("change_points", share - F.lag(share).over(period_window))
        .withColumn("change_since_first", share - F.first(share).over(period_window))
    )


def fare_baselines(
    trips: DataFrame, group_key: Sequence[str], min_trips: int
) -> DataFrame:
    """Compute fare count, mean and stddev for groups with at least `min_trips` and nonzero variance."""
    baselines = trips.groupBy(*group_key).agg(
        F.count("*").alias("baseline_trips"),
        exact_mean("fare_amount").alias("baseline_fare"),
        population_stddev("fare_amount").alias("baseline_deviation"),
    )
    has_variance = is_finite("baseline_deviation") & (F.col("baseline_deviation") > 0)
    return baselines.filter((F.col("baseline_trips") >= min_trips) & has_variance)


def score_fares(
    trips: DataFrame, baselines: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Inner-join trips with finite fares to their `fare_baselines` row and add a `z_score`."""
    score = z_score("fare_amount", "baseline_fare", "baseline_deviation")
    joined = trips.filter(is_finite("fare_amount")).join(baselines, list(join_key))
    return joined.withColumn("z_score", score)


def exceeds_threshold(score: Column, threshold: float) -> Column:
    """Check that `score` exceeds `threshold` both before and after rounding to two decimals."""
    return (score > threshold) & (F.round(score, 2) > threshold)


def route_fare_outliers(
    trips: DataFrame, z_threshold: float = 2.0, min_trips: int = 5
) -> DataFrame:
    """Find trips whose fare is more than `z_threshold` standard deviations from the route mean.

    Baselines are materialized first so that Spark can broadcast them based on their actual size.
    This avoids shuffling the trips, which are skewed toward busy routes.
    """
    return (
        score_fares(
            trips, materialize(fare_baselines(trips, ROUTE_KEY, min_trips)), ROUTE_KEY
        )
        .filter(exceeds_threshold(F.abs("z_score"), z_threshold))
        .select(
            "taxi_type",
            "pickup_datetime",
            *ROUTE_KEY,
            "fare_amount",
            F.col("baseline_trips").alias("route_trips"),
            F.col("baseline_fare").alias("route_avg_fare"),
            "z_score",
        )
    )


def fare_sigma_clipping(
    trips: DataFrame, z_threshold: float = 3.0, iterations: int = 10
) -> DataFrame:
    """Compute each location's fare mean and standard deviation after iterative outlier removal.

    `rounds` counts the iterations that removed outliers. All iterations use windows with the same
    partitioning of the fare counts, so they share one shuffle and need no separate Spark jobs.
    """
    location_key = ["pulocationid"]
    cents = F.col("cents")
    inlier_count = F.when(F.col("removed_in") == 0, F.col("trip_count"))
    count, total, sum_squares = (
        group_total(inlier_count * cents**power, location_key) for power in range(3)
    )
    all_equal = F.count(inlier_count).over(Window.partitionBy(*location_key)) == 1
    scaled_variance = F.when(all_equal, 0.0).otherwise(
        F.abs(count * sum_squares - total * total)
    )

    def with_moments(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"mean": total / count, "deviation": F.sqrt(scaled_variance) / count}
        )

    fare_counts = count_trips(
        trips, *location_key, to_hundredths("fare_amount").alias("cents")
    )
    fare_counts = with_moments(fare_counts.withColumn("removed_in", F.lit(0)))
    is_outlier = is_true(
        exceeds_threshold(F.abs(z_score("cents", "mean", "deviation")), z_threshold)
    )
    for iteration in range(1, iterations + 1):
        removed_in = F.when(inlier_count.isNotNull() & is_outlier, iteration).otherwise(
            F.col("removed_in")
        )
        fare_counts = with_moments(fare_counts.withColumn("removed_in", removed_in))
    return fare_counts.groupBy(*location_key).agg(
        F.sum("trip_count").alias("trip_count"),
        F.sum(inlier_count).alias("kept_trips"),
        F.max("removed_in").alias("rounds"),
        (F.first("mean") / 100).alias("clipped_mean"),
        (F.first("deviation") / 100).alias("clipped_stddev"),
    )
