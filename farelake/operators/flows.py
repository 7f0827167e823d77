"""Origin-destination flows of trips and revenue.

Trips are pre-aggregated by route. The number of routes is at most the number of zones squared,
which bounds the size of every downstream window and join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.measures import (
    group_total,
    percent,
    row_number_in_group,
    running_total,
    share_pct,
)
from farelake.functions.money import (
    exact_mean,
    exact_sum,
    to_hundredths,
    round_to_integer,
)
from farelake.functions.trips import speed_mph
from farelake.operators.staging import has_plausible_duration
from farelake.operators.zones import join_zone_attributes
from farelake.periods import PERIOD_COLUMNS
from farelake.schemas import FEED_PERIOD_COLUMNS, ROUTE_KEY


def explode_trip_endpoints(trips: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode each trip into pickup and dropoff rows with `location_id`, time `at` and `is_pickup`."""

    def build_endpoint(location_column: str, prefix: str) -> Column:
        return F.struct(
            F.col(location_column).alias("location_id"),
            F.col(f"{prefix}_datetime").alias("at"),
            F.lit(prefix == "pickup").alias("is_pickup"),
        )

    return trips.select(
        *extra_columns,
        F.inline(F.array(*map(build_endpoint, ROUTE_KEY, ("pickup", "dropoff")))),
    )


def count_departures_and_arrivals(
    endpoints: DataFrame, *group_key: Column | str
) -> DataFrame:
    """Count `departures` and `arrivals` per group in the output of `explode_trip_endpoints`."""
    return endpoints.groupBy(*group_key).agg(
        F.count_if("is_pickup").alias("departures"),
        F.count_if(~F.col("is_pickup")).alias("arrivals"),
    )


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """Compute net arrivals per location and hour, with a running total over the day."""
    hourly_counts = count_departures_and_arrivals(
        explode_trip_endpoints(trips), "location_id", F.hour("at").alias("hour_of_day")
    )
    net_flows = hourly_counts.withColumn(
        "net_arrivals", F.col("arrivals") - F.col("departures")
    )
    running_net = running_total("net_arrivals", ["location_id"], ["hour_of_day"])
    return net_flows.withColumn("running_net", running_net)


def top_destinations(trips: DataFrame, zones: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most frequent destinations per pickup location, with trip share and mean fare."""
    origin_key = ["pulocationid"]
    ranked = (
        trips.groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("trip_count"),
            exact_mean("fare_amount").alias("avg_fare"),
        )
        .withColumn("share_pct", share_pct("trip_count", origin_key))
        .withColumn(
            "destination_rank",
            row_number_in_group(origin_key, [F.desc("trip_count"), "dolocationid"]),
        )
        .filter(F.col("destination_rank") <= top_n)
    )
    return join_zone_attributes(
        ranked, zones, "dolocationid", dropoff_zone="zone"
    ).select(
        "pulocationid",
        "destination_rank",
        "dolocationid",
        "dropoff_zone",
        "trip_count",
        "share_pct",
        "avg_fare",
    )


def route_revenue_concentration(trips: DataFrame) -> DataFrame:
    """Rank routes by monthly revenue and flag the smallest set that accounts for 80% of it."""
    cents = round_to_integer(to_hundredths("fare_amount")).try_cast("bigint")
    revenue_order = [F.desc("revenue_cents"), *ROUTE_KEY]
    cumulative_revenue = running_total("revenue_cents", PERIOD_COLUMNS, revenue_order)
    total_revenue = group_total("revenue_cents", PERIOD_COLUMNS)
    return (
        trips.groupBy(*PERIOD_COLUMNS, *ROUTE_KEY)
        .agg(F.sum(cents).alias("revenue_cents"))
        .withColumns(
            {
                "revenue_rank": row_number_in_group(PERIOD_COLUMNS, revenue_order),
                "cumulative_pct": percent(cumulative_revenue, total_revenue),
                "in_top_80": (cumulative_revenue - F.col("revenue_cents")) * 5
                < total_revenue * 4,
            }
        )
    )


def rush_hour_slowdown(trips: DataFrame) -> DataFrame:
    """Compare weekday rush-hour and off-peak speeds per route, as total miles over total hours."""
    segments = {"rush": F.col("is_rush_hour"), "offpeak": ~F.col("is_rush_hour")}

    def compute_speed(segment: Column) -> Column:
        miles, minutes = (
            F.sum(F.when(segment, F.col(name)))
            for name in ("trip_distance", "trip_duration_mins")
        )
        return speed_mph(miles, minutes)

    return (
        trips.filter(
            (F.col("trip_distance") > 0)
            & has_plausible_duration()
            & ~F.col("is_weekend")
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            *(
                F.count_if(segment).alias(f"{name}_trips")
                for name, segment in segments.items()
            ),
            *(
                compute_speed(segment).alias(f"{name}_mph")
                for name, segment in segments.items()
            ),
        )
        .filter((F.col("rush_trips") > 0) & (F.col("offpeak_trips") > 0))
        .withColumn("slowdown_ratio", F.try_divide("offpeak_mph", "rush_mph"))
    )


def service_zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and fares between airport, core and outer service zones per feed and month."""
    flows = join_zone_attributes(
        trips, zones, "pulocationid", pickup_service="service_zone"
    )
    flows = join_zone_attributes(
        flows, zones, "dolocationid", dropoff_service="service_zone"
    )
    return (
        flows.groupBy(*FEED_PERIOD_COLUMNS, "pickup_service", "dropoff_service")
        .agg(
            F.count("*").alias("trip_count"),
            exact_sum("fare_amount").alias("total_fare"),
            exact_mean("trip_distance").alias("avg_distance_miles"),
        )
        .withColumn("revenue_share_pct", share_pct("total_fare", FEED_PERIOD_COLUMNS))
    )
