-- The identity of every row of the three feeds.
SELECT taxi_type, year, month, pickup_datetime, dropoff_datetime, pulocationid, dolocationid
FROM {raw_rows}
UNION ALL
SELECT 'fhv', year, month, pickup_datetime, dropoff_datetime, pulocationid, dolocationid
FROM fhv_tripdata
