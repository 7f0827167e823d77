"""Schema definitions for the lake's inputs and the silver table.

Trip times are local wall-clock times and monitoring times are UTC. Both are `timestamp_ntz`, so
no result depends on the time zone of the session or the machine.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


YELLOW_FEED_SCHEMA = schema_of(
    vendorid=BIGINT,
    tpep_pickup_datetime=TIMESTAMP,
    tpep_dropoff_datetime=TIMESTAMP,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    rate_code=INT,
    store_and_fwd_flag=STRING,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    payment_type=BIGINT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    total_amount=DOUBLE,
    year=STRING,
    month=STRING,
)

GREEN_FEED_SCHEMA = schema_of(
    vendorid=BIGINT,
    lpep_pickup_datetime=TIMESTAMP,
    lpep_dropoff_datetime=TIMESTAMP,
    store_and_fwd_flag=STRING,
    rate_code=INT,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    passenger_count=BIGINT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    ehail_fee=DOUBLE,
    total_amount=DOUBLE,
    payment_type=DOUBLE,
    congestion_surcharge=DOUBLE,
    year=STRING,
    month=STRING,
)

FHV_FEED_SCHEMA = schema_of(
    dispatching_base_num=STRING,
    pickup_datetime=TIMESTAMP,
    dropoff_datetime=TIMESTAMP,
    pulocationid=BIGINT,
    dolocationid=BIGINT,
    sr_flag=INT,
    affiliated_base_number=STRING,
    year=STRING,
    month=STRING,
)

ZONE_LOOKUP_SCHEMA = schema_of(
    locationid=BIGINT, borough=STRING, zone=STRING, service_zone=STRING
)

SILVER_TRIPS_SCHEMA = schema_of(
    taxi_type=STRING,
    pickup_datetime=TIMESTAMP,
    dropoff_datetime=TIMESTAMP,
    trip_duration_mins=DOUBLE,
    trip_distance=DOUBLE,
    pulocationid=BIGINT,
    pickup_borough=STRING,
    pickup_zone=STRING,
    dolocationid=BIGINT,
    dropoff_borough=STRING,
    dropoff_zone=STRING,
    passenger_count=INT,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
    tip_pct=DOUBLE,
    payment_type=INT,
    pickup_hour=INT,
    pickup_day_of_week=INT,
    is_weekend=BOOLEAN,
    is_rush_hour=BOOLEAN,
    year=STRING,
    month=STRING,
)

BRONZE_OBJECTS_SCHEMA = schema_of(
    bucket_name=STRING,
    object_key=STRING,
    version_id=STRING,
    size_bytes=BIGINT,
    last_modified=TIMESTAMP,
    storage_class=STRING,
)

METRIC_SAMPLES_SCHEMA = schema_of(
    metric_name=STRING,
    resource_name=STRING,
    run_id=STRING,
    sampled_at=TIMESTAMP,
    received_at=TIMESTAMP,
    metric_value=DOUBLE,
    unit=STRING,
)

ALARM_RULES_SCHEMA = schema_of(
    rule_name=STRING,
    metric_name=STRING,
    statistic=STRING,
    period_seconds=INT,
    comparison=STRING,
    threshold=DOUBLE,
    missing_breaches=BOOLEAN,
)

PERIOD_SCHEMA = schema_of(year=STRING, month=STRING)
FEED_PERIOD_SCHEMA = schema_of(year=STRING, month=STRING, taxi_type=STRING)

# All feeds land in bronze; only metered feeds have fares and are cleaned into silver.
FEED_SCHEMAS = {
    "yellow": YELLOW_FEED_SCHEMA,
    "green": GREEN_FEED_SCHEMA,
    "fhv": FHV_FEED_SCHEMA,
}
FEEDS = tuple(FEED_SCHEMAS)
METERED_FEEDS = ("yellow", "green")

# Shared composite keys. Trips have no ID, so timestamps and locations form their natural key.
ROUTE_KEY = ("pulocationid", "dolocationid")
TRIP_KEY = ("pickup_datetime", "dropoff_datetime", *ROUTE_KEY)
FEED_PERIOD_COLUMNS = ("year", "month", "taxi_type")
