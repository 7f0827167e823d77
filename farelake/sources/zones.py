"""Read and write the zone lookup table, stored as CSV in the bronze layer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import create_literal_df
from farelake.schemas import BIGINT, STRING, schema_of
from farelake.sources.csv_files import read_csv

# The zone CSV schema and the corresponding column names in the zone dimension.
ZONE_FILE_SCHEMA = schema_of(
    LocationID=BIGINT, Borough=STRING, Zone=STRING, service_zone=STRING
)
ZONE_COLUMNS = ("location_id", "borough", "zone", "service_zone")


def zone_file_path(bronze_path: str) -> str:
    """Return the zone lookup path, which is either a CSV file or a folder containing one."""
    return f"{bronze_path}/reference/zones.csv"


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone CSV file as the zone dimension, preserving name values verbatim."""
    return read_csv(spark, path, ZONE_FILE_SCHEMA, line_end=None).toDF(*ZONE_COLUMNS)


def read_zones(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read the zone dimension from the bronze layer."""
    return read_zone_file(spark, zone_file_path(bronze_path))


def require_unique_ids(zones: DataFrame) -> DataFrame:
    """Return `zones`, raising ValueError on duplicate IDs, which would fan out trips in a join."""
    duplicate = zones.groupBy("location_id").count().filter(F.col("count") > 1).first()
    if duplicate:
        raise ValueError(f"the zone list repeats the id {duplicate.location_id}")
    return zones


def write_zones(zones: DataFrame, bronze_path: str) -> None:
    """Write the zone dimension as CSV, with quoted strings and empty fields for nulls.

    Lines are built manually because Spark's CSV writer can only force quotes on all fields,
    including nulls. The output has just one line per city zone, so it is written as a single file.
    """
    fields = [
        F.col("location_id").cast("string"),
        *map(_quote_csv_field, ZONE_COLUMNS[1:]),
    ]
    lines = zones.select("location_id", F.concat_ws(",", *fields).alias("line"))
    header = create_literal_df(
        zones.sparkSession, [(None, ",".join(ZONE_FILE_SCHEMA.names))], lines.schema
    )
    sorted_lines = header.union(lines).coalesce(1).sortWithinPartitions("location_id")
    sorted_lines.select("line").write.mode("overwrite").text(
        zone_file_path(bronze_path)
    )


def _quote_csv_field(name: str) -> Column:
    quote = F.lit('"')
    return F.coalesce(
        F.concat(quote, F.replace(name, quote, F.lit('""')), quote), F.lit("")
    )
