WITH trips AS {staged_trips},
failures AS (
    SELECT 'min_fare' AS test_name, fare_amount AS offending_value, * FROM trips
    WHERE taxi_type IN ('yellow', 'green') AND fare_amount < 3
    UNION ALL
    SELECT 'valid_duration', trip_duration_mins, * FROM trips
    WHERE trip_duration_mins NOT BETWEEN 1 AND 240
    UNION ALL
    SELECT 'valid_tip_pct', tip_pct, * FROM trips WHERE tip_pct < 0
)
SELECT test_name, taxi_type, year, month, pickup_datetime, dropoff_datetime,
       pickup_location_id, dropoff_location_id, offending_value
FROM failures
