WITH spread AS (
    SELECT pickup_borough, fare_amount,
           time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM trip_history
)
SELECT pickup_borough, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS trip_count, max(fare_amount) AS max_fare
FROM spread GROUP BY ALL
