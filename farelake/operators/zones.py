"""Location ID lookups against the zone dimension.

The joins intentionally omit a broadcast hint. Spark knows the size of the zone file and broadcasts
it when it is below `spark.sql.autoBroadcastJoinThreshold`. Otherwise it uses a shuffle join, and
adaptive query execution splits the skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.measures import group_total

ZONE_NAME_COLUMNS = ("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone")


def join_zone_attributes(
    df: DataFrame, zones: DataFrame, join_key: str, **attributes: str
) -> DataFrame:
    """Left join zone attributes, given as `alias="attribute"`, on `join_key`; null if unmatched."""
    zone_columns = (
        F.col(attribute).alias(alias) for alias, attribute in attributes.items()
    )
    return df.join(
        zones.select(F.col("location_id").alias(join_key), *zone_columns),
        join_key,
        "left",
    )


def with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the borough and zone names for each trip's pickup and dropoff locations."""
    trips = join_zone_attributes(
        trips, zones, "pulocationid", pickup_borough="borough", pickup_zone="zone"
    )
    return join_zone_attributes(
        trips, zones, "dolocationid", dropoff_borough="borough", dropoff_zone="zone"
    )


def with_ids_per_name(zones: DataFrame) -> DataFrame:
    """Add `ids_with_name`, the number of location IDs sharing a borough and zone name.

    Where it exceeds 1, reports that group by name merge those IDs.
    """
    return zones.withColumn("ids_with_name", group_total(F.lit(1), ["borough", "zone"]))
