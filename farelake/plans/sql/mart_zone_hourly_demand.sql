SELECT pickup_borough, pickup_zone, pulocationid AS pickup_location_id, pickup_hour,
       pickup_day_of_week, is_weekend, is_rush_hour, taxi_type, year, month,
       count(*) AS trip_count,
       round(avg(round(fare_amount * 100))) / 100 AS avg_fare,
       round(avg(round(trip_distance * 100))) / 100 AS avg_distance_miles,
       round(avg(trip_duration_mins * 100)) / 100 AS avg_duration_mins,
       round(avg(round(tip_pct * 100))) / 100 AS avg_tip_pct,
       sum(round(fare_amount * 100)) / 100 AS total_revenue,
       round(avg(passenger_count * 100)) / 100 AS avg_passengers,
       round(avg(6000 * trip_distance / nullif(trip_duration_mins, 0))) / 100 AS avg_speed_mph
FROM {paid_trips} GROUP BY ALL
