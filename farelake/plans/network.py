"""Queries on the graph of locations and routes."""

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import communities, network
from farelake.plans.inputs import history, zones
from farelake.sources.tables import SourceTables


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by visit frequency in a random walk over the observed trips."""
    return network.zone_flow_rank(history(spark, data_dir))


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build catchment areas by linking each location to its most frequent destination."""
    return network.zone_catchments(history(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths by travel time over the observed routes."""
    return network.zone_travel_times(history(spark, data_dir))


def flow_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the historical origin-destination matrix to match the yellow feed's totals."""
    recent_trips = SourceTables(spark, data_dir).read("yellow_tripdata")
    return network.flow_matrix_balancing(history(spark, data_dir), recent_trips)


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of locations with more trips between them than expected by chance."""
    return communities.zone_communities(
        history(spark, data_dir), zones(spark, data_dir)
    )
