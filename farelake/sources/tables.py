"""Readers for source tables, each stored as a Parquet file or folder named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelake import schemas

TABLE_SCHEMAS = {
    "yellow_tripdata": schemas.YELLOW_FEED_SCHEMA,
    "green_tripdata": schemas.GREEN_FEED_SCHEMA,
    "fhv_tripdata": schemas.FHV_FEED_SCHEMA,
    "zone_lookup": schemas.ZONE_LOOKUP_SCHEMA,
    "trip_history": schemas.SILVER_TRIPS_SCHEMA,
    "trip_provisional": schemas.SILVER_TRIPS_SCHEMA,
    "bronze_objects": schemas.BRONZE_OBJECTS_SCHEMA,
    "metric_samples": schemas.METRIC_SAMPLES_SCHEMA,
    "alarm_rules": schemas.ALARM_RULES_SCHEMA,
}


@dataclass(frozen=True)
class SourceTables:
    """Reads the tables in `folder` with their declared schemas, in batch or streaming mode.

    Streams read at most `batch_bytes` of new files per micro-batch, so that processing a backlog
    does not exceed the cluster's capacity.
    """

    spark: SparkSession
    folder: str
    batch_bytes: int = 64 << 30

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read the full table as a batch DataFrame."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Stream the table's existing and newly added files, regardless of file age."""
        # By default, Spark skips files more than a week older than the newest file it has seen.
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table]).option(
            "maxFileAge", "365000d"
        )
        # File streams need a folder or a glob. Braces make a glob that also matches a single file.
        pattern = self.path(f"{{{table}}}")
        return reader.option("maxBytesPerTrigger", self.batch_bytes).parquet(pattern)

    def feeds(
        self, names: tuple[str, ...] = schemas.METERED_FEEDS
    ) -> dict[str, DataFrame]:
        """Return the raw feeds keyed by name, each with its own schema."""
        return {name: self.read(f"{name}_tripdata") for name in names}

    def feed_streams(self) -> dict[str, DataFrame]:
        """Return the metered feeds as streaming DataFrames, keyed by name."""
        return {name: self.stream(f"{name}_tripdata") for name in schemas.METERED_FEEDS}

    def history(self) -> DataFrame:
        """Read the silver trips written by previous loads."""
        return self.read("trip_history")

    def zones(self) -> DataFrame:
        """Read the zone dimension: location_id, borough, zone and service_zone."""
        return self.read("zone_lookup").withColumnRenamed("locationid", "location_id")
