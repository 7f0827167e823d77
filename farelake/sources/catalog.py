"""Register stored files as tables in the session catalog. No function here reads or moves data."""

import logging
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from farelake.sources import storage
from farelake.sources.partitioned import PartitionedTable
from farelake.sources.storage import Partition

log = logging.getLogger(__name__)


class PartitionChanges(NamedTuple):
    """Partitions added to the catalog, and registered partitions missing from storage."""

    added: set[Partition]
    vanished: set[Partition]


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create the database if it does not exist."""
    location = _quote_sql_string(storage.qualify_path(spark, folder))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}")


def create_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
) -> None:
    """Create an external table over the Parquet files at `path` if it does not exist.

    Raises `ValueError` if the table exists at another location, since jobs would otherwise write
    to one path and read from another.
    """
    location = storage.qualify_path(spark, path)
    if spark.catalog.tableExists(name):
        details = {
            row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        if location not in (
            details.get("Location"),
            unquote(details.get("Location", "")),
        ):
            raise ValueError(
                f"{name} already names {details.get('Location')}, not {location}"
            )
        return
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {_quote_sql_string(location)}"
    )


def register(table: PartitionedTable, name: str) -> PartitionChanges:
    """Register a partitioned table as `name`, or update its partition metadata if it exists.

    A partition missing from storage is logged and stays registered with no rows, so that data loss
    is noticed rather than silently accepted.
    """
    spark = table.spark
    create_table(spark, name, table.path, table.schema, table.partition_by)
    partition_rows = spark.sql(f"SHOW PARTITIONS {name}").collect()
    registered = {
        storage.parse_partition_values(row.partition, len(table.partition_by))
        for row in partition_rows
    }
    stored = table.partitions()
    changes = PartitionChanges(added=stored - registered, vanished=registered - stored)
    for partition in sorted(changes.vanished):
        log.warning(
            "%s: partition %s has vanished from storage", name, "/".join(partition)
        )
    if changes.added:
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return changes


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
