SELECT taxi_type, pickup_datetime, dropoff_datetime, pickup_hour, pickup_day_of_week,
       is_weekend, is_rush_hour,
       pulocationid AS pickup_location_id, pickup_borough, pickup_zone,
       dolocationid AS dropoff_location_id, dropoff_borough, dropoff_zone,
       trip_distance AS trip_distance_miles, trip_duration_mins, passenger_count,
       fare_amount, tip_amount, total_amount, tip_pct, payment_type, year, month
FROM {paid_trips}
