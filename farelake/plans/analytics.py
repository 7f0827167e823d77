"""Analytical queries on demand, fares, flows and trip timing."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import demand, fares, fleet, flows, timing
from farelake.plans.inputs import history, read_paid_history, zones
from farelake.schemas import FEEDS
from farelake.sources.tables import SourceTables


def feed_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yellow, green and for-hire vehicle pickups per borough and month."""
    tables = SourceTables(spark, data_dir)
    return demand.feed_market_share(tables.feeds(FEEDS), tables.zones())


def peak_zone_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten busiest pickup locations and their change in rank."""
    return demand.peak_zone_rank_movement(history(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hour-by-weekday demand matrix for each borough."""
    return demand.weekday_hour_heatmap(history(spark, data_dir))


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily pickups per location with a 7-day average, weekly change and month-to-date total."""
    return demand.daily_demand_trend(history(spark, data_dir))


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly demand spikes per location against the same hour in the previous four weeks."""
    return demand.demand_spikes(history(spark, data_dir))


def revenue_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month's change in fare revenue into volume, price and route mix effects."""
    return fares.revenue_change_bridge(read_paid_history(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly revenue and per-trip averages at the zone, borough and city levels."""
    return fares.revenue_rollup(read_paid_history(spark, data_dir))


def fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fare quartiles and the 95th percentile per borough, feed and month."""
    return fares.fare_percentiles(read_paid_history(spark, data_dir))


def period_fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the fare distribution."""
    return fares.period_fare_drift(read_paid_history(spark, data_dir))


def tip_rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of card tip rates per borough, for rush hour and off-peak."""
    return fares.tip_rate_histogram(read_paid_history(spark, data_dir))


def cashless_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in card payment share per borough and feed."""
    return fares.cashless_month_change(read_paid_history(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route."""
    return fares.route_fare_outliers(read_paid_history(spark, data_dir))


def fare_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-resistant fare baseline per location using sigma clipping."""
    return fares.fare_sigma_clipping(read_paid_history(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrivals and departures per location and hour of day."""
    return flows.zone_net_flow(history(spark, data_dir))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent destinations for each pickup location."""
    return flows.top_destinations(
        read_paid_history(spark, data_dir), zones(spark, data_dir)
    )


def route_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by monthly revenue and flag the top routes that account for 80% of it."""
    return flows.route_revenue_concentration(read_paid_history(spark, data_dir))


def rush_hour_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday rush-hour and off-peak speeds for each route."""
    return flows.rush_hour_slowdown(history(spark, data_dir))


def service_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trips and revenue between airport, core and outer service zones."""
    return flows.service_zone_flows(
        read_paid_history(spark, data_dir), zones(spark, data_dir)
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day."""
    return timing.peak_concurrent_trips(history(spark, data_dir))


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wait from each dropoff to the next pickup at the same location."""
    return timing.next_pickup_wait(history(spark, data_dir))


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that could have been pooled with another on the same route."""
    return timing.poolable_trips(history(spark, data_dir))


def minimum_fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of vehicle shifts needed to cover each day's trips by chaining them."""
    return fleet.minimum_fleet_size(history(spark, data_dir))
