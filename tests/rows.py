"""Test data factories with valid defaults that tests override as needed."""

import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from farelake import schemas
from farelake.operators.cleaning import TIMESTAMP_PREFIXES
from farelake.sources.tables import TABLE_SCHEMAS

# A Monday, in the morning rush hour.
PICKUP_TIME = datetime(2026, 2, 9, 8)
SAMPLE_TIME = datetime(2026, 4, 20)

ZONES = [
    {"locationid": 4, "borough": "North", "zone": "Docks", "service_zone": "core"},
    {
        "locationid": 7,
        "borough": "South",
        "zone": "Airfield",
        "service_zone": "airport",
    },
]


def raw_trip(pickup=PICKUP_TIME, seconds=900, **changes):
    """Build a valid raw trip record with partition values derived from its pickup time."""
    return {
        "vendorid": 1,
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(seconds=seconds),
        "pulocationid": 4,
        "dolocationid": 7,
        "passenger_count": 1,
        "payment_type": 1,
        "trip_distance": 3.0,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "year": f"{pickup:%Y}",
        "month": f"{pickup:%m}",
    } | changes


def silver_trip(pickup=PICKUP_TIME, seconds=900, **changes):
    """Build a `raw_trip` record with the silver table's derived columns."""
    derived = {
        "taxi_type": "yellow",
        "trip_duration_mins": seconds / 60,
        "pickup_borough": "North",
        "pickup_zone": "Docks",
        "dropoff_borough": "South",
        "dropoff_zone": "Airfield",
        "tip_pct": 20.0,
        "pickup_hour": pickup.hour,
        "pickup_day_of_week": pickup.isoweekday() % 7 + 1,
        "is_weekend": pickup.isoweekday() > 5,
        "is_rush_hour": pickup.hour in (7, 8, 9, 17, 18, 19),
    }
    return raw_trip(pickup, seconds) | derived | changes


def sample(offset_seconds, value, metric="ingest_errors", delay=1, **changes):
    """Build a metric sample timestamped `offset_seconds` after `SAMPLE_TIME`."""
    return {
        "metric_name": metric,
        "resource_name": "site",
        "sampled_at": SAMPLE_TIME + timedelta(seconds=offset_seconds),
        "received_at": SAMPLE_TIME + timedelta(seconds=offset_seconds + delay),
        "metric_value": value,
    } | changes


def alarm_rule(**changes):
    """Build an alarm rule that fires on any ingest error in a five-minute window."""
    return {
        "rule_name": "errors",
        "metric_name": "ingest_errors",
        "statistic": "sum",
        "period_seconds": 300,
        "comparison": ">=",
        "threshold": 1.0,
        "missing_breaches": False,
    } | changes


def add_seconds(seconds, start=PICKUP_TIME):
    """Return `start` offset by the given number of seconds."""
    return start + timedelta(seconds=seconds)


def _to_arrow_table(rows, schema):
    def strip_timestamp_prefix(name):
        for prefix in TIMESTAMP_PREFIXES.values():
            name = name.removeprefix(prefix)
        return name

    columns = {
        name: [row.get(strip_timestamp_prefix(name)) for row in rows]
        for name in schema.names
    }
    return pa.table(columns, schema=to_arrow_schema(schema))


def create_df(spark, schema, rows):
    """Create a DataFrame from the rows, filling missing columns with nulls."""
    schema = schema.toNullable()
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def feeds(spark, **rows_by_feed):
    """Create raw DataFrames keyed by feed name, each with its feed's schema."""
    return {
        feed: create_df(spark, schemas.FEED_SCHEMAS[feed], rows_by_feed[feed])
        for feed in rows_by_feed
    }


def history(spark, rows):
    """Create a DataFrame with the silver trips schema."""
    return create_df(spark, schemas.SILVER_TRIPS_SCHEMA, rows)


def zones(spark, rows=ZONES):
    """Create a zone dimension DataFrame."""
    return create_df(spark, schemas.ZONE_LOOKUP_SCHEMA, rows).withColumnRenamed(
        "locationid", "location_id"
    )


def add_file(data_dir, table, rows):
    """Append the rows to a table in `data_dir` as a new Parquet file and return its path."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden path first so a running stream never reads a partial file.
    staging_path = table_dir / ".incoming"
    pq.write_table(_to_arrow_table(rows, TABLE_SCHEMAS[table]), staging_path)
    return staging_path.rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir, **rows_by_table):
    """Write all source tables to `data_dir`; unspecified tables are written empty."""
    for table in TABLE_SCHEMAS:
        add_file(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)
