SELECT taxi_type, year, month, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       pickup_zone, dropoff_zone, trip_duration_mins, trip_distance,
       fare_amount, tip_amount, total_amount
FROM {clean_trips}
