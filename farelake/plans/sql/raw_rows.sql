-- Every row of the two metered feeds under common names and types.
WITH feeds AS (
    SELECT 'yellow' AS taxi_type, tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime, *
    FROM yellow_tripdata
    UNION ALL BY NAME
    SELECT 'green' AS taxi_type, lpep_pickup_datetime AS pickup_datetime,
           lpep_dropoff_datetime AS dropoff_datetime, *
    FROM green_tripdata
)
SELECT *,
       TRY_CAST(trunc(passenger_count) AS INTEGER) AS passengers,
       TRY_CAST(trunc(payment_type) AS INTEGER) AS payment,
       date_diff('second', pickup_datetime, dropoff_datetime) AS seconds,
       year || '-' || month AS file_period,
       strftime(pickup_datetime, '%Y-%m') AS pickup_period
FROM feeds
