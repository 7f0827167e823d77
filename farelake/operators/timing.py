"""Temporal trip analysis: concurrency, time to the next pickup and ride pooling.

Self-joins would generate pairs of trips, so these operators use sweep-line algorithms instead.
Trips are pre-aggregated by timestamp, which collapses duplicates into one row. The sweep is then
partitioned into hourly buckets to avoid skew, spreading the busiest location or route over
thousands of tasks. Boundary state is propagated to adjacent buckets, so the results are exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.columns import is_true
from farelake.functions.measures import percent, running_total, sum_where
from farelake.functions.wallclock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    seconds_between,
    window_number,
)
from farelake.operators.demand import count_trips
from farelake.operators.flows import (
    count_departures_and_arrivals,
    explode_trip_endpoints,
)
from farelake.schemas import ROUTE_KEY


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return peak concurrency at any pickup time per feed and day, and when it first occurred."""
    valid_trips = trips.filter(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    event_counts = count_departures_and_arrivals(
        explode_trip_endpoints(valid_trips, "taxi_type"), "at", "taxi_type"
    ).withColumns(
        {
            "hour": window_number("at", SECONDS_PER_HOUR),
            "change": F.col("departures") - F.col("arrivals"),
        }
    )

    # Peaks are (negated concurrency, timestamp) structs, so min picks the highest, then the earliest.
    partition_columns = ["hour", "taxi_type"]
    hourly_stats = (
        event_counts.withColumn(
            "depth", -running_total("change", partition_columns, ["at"])
        )
        .groupBy(*partition_columns)
        .agg(
            F.sum("change").alias("change"),
            F.sum("departures").alias("departures"),
            F.min(F.when(F.col("departures") > 0, F.struct("depth", "at"))).alias(
                "peak"
            ),
        )
    )
    active_at_hour_start = running_total("change", ["taxi_type"], ["hour"]) - F.col(
        "change"
    )
    peak = F.min(
        F.struct((F.col("peak.depth") - F.col("carried_in")).alias("depth"), "peak.at")
    )
    return (
        hourly_stats.withColumn("carried_in", active_at_hour_start)
        .filter(F.col("departures") > 0)
        .groupBy("taxi_type", F.to_date("peak.at").alias("pickup_date"))
        .agg(
            F.sum("departures").alias("trip_count"),
            (-peak["depth"]).alias("peak_trips"),
            peak["at"].alias("peak_at"),
        )
    )


def next_pickup_wait(
    trips: DataFrame, max_wait_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Aggregate the wait from a dropoff to that location's next pickup, by location and hour of day.

    Events are partitioned into time buckets of `max_wait_seconds`, so each bucket needs only one
    extra row: the first pickup of the next bucket.
    """
    event_counts = count_departures_and_arrivals(
        explode_trip_endpoints(trips), "at", "location_id"
    ).select(
        "location_id",
        window_number("at", max_wait_seconds).alias("slot"),
        "at",
        F.when(F.col("departures") > 0, F.col("at")).alias("pickup"),
        "arrivals",
    )
    next_bucket_pickups = trips.groupBy(
        F.col("pulocationid").alias("location_id"),
        (window_number("pickup_datetime", max_wait_seconds) - 1).alias("slot"),
    ).agg(
        F.min("pickup_datetime").alias("at"), F.min("pickup_datetime").alias("pickup")
    )

    lookahead_window = (
        Window.partitionBy("slot", "location_id")
        .orderBy(F.desc("at"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    wait = F.when(F.col("wait") <= max_wait_seconds, F.col("wait"))
    matched_count = sum_where(wait.isNotNull(), "arrivals")
    return (
        event_counts.unionByName(next_bucket_pickups, allowMissingColumns=True)
        .withColumn("next_pickup", F.min("pickup").over(lookahead_window))
        .filter(F.col("arrivals") > 0)
        .withColumn("wait", seconds_between("at", "next_pickup"))
        .groupBy(
            F.col("location_id").alias("dolocationid"),
            F.hour("at").alias("dropoff_hour"),
        )
        .agg(
            F.sum("arrivals").alias("dropoffs"),
            matched_count.alias("matched"),
            F.try_divide(F.sum(wait * F.col("arrivals")), matched_count).alias(
                "avg_wait_seconds"
            ),
            F.max(wait).alias("max_wait_seconds"),
        )
    )


def poolable_trips(trips: DataFrame, within_seconds: int = 300) -> DataFrame:
    """Count trips starting within `within_seconds` of another on the same route, per pickup location.

    Pairs are counted without being materialized. A row near a time bucket boundary is replicated
    to the adjacent bucket, where other rows can match it but it is not counted again.
    """
    max_gap_micros = within_seconds * MICROS_PER_SECOND
    bucket_micros = max(SECONDS_PER_HOUR, within_seconds) * MICROS_PER_SECOND
    pickup_micros = F.col("at")
    count = F.col("trip_count")
    buckets = F.sequence(
        F.floor((pickup_micros - max_gap_micros) / bucket_micros),
        F.floor((pickup_micros + max_gap_micros) / bucket_micros),
    )
    pickup_counts = (
        count_trips(trips, "pickup_datetime", *ROUTE_KEY)
        .select(*ROUTE_KEY, epoch_micros("pickup_datetime").alias("at"), "trip_count")
        .withColumn("slot", F.explode(buckets))
    )

    # Spark recomputes a sliding frame for every row; subtracting two running sums takes linear time.
    route_window = Window.partitionBy("slot", *ROUTE_KEY).orderBy("at")
    preceding_count, out_of_range_count = (
        F.sum(count).over(route_window.rangeBetween(Window.unboundedPreceding, -gap))
        for gap in (1, max_gap_micros + 1)
    )
    with_neighbours = pickup_counts.withColumns(
        {
            "earlier": F.coalesce(preceding_count, F.lit(0))
            - F.coalesce(out_of_range_count, F.lit(0)),
            "has_later": is_true(
                F.lead(pickup_micros).over(route_window) - pickup_micros
                <= max_gap_micros
            ),
        }
    ).filter(F.col("slot") == F.floor(pickup_micros / bucket_micros))

    pair_count = count * F.col("earlier") + F.shiftright(count * (count - 1), 1)
    is_poolable = (count > 1) | (F.col("earlier") > 0) | F.col("has_later")
    return (
        with_neighbours.groupBy("pulocationid")
        .agg(
            F.sum(count).alias("trip_count"),
            F.sum(pair_count).alias("pair_count"),
            sum_where(is_poolable, count).alias("poolable_count"),
        )
        .withColumn("poolable_pct", percent("poolable_count", "trip_count"))
    )
