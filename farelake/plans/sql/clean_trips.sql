-- The silver trips that the metered feeds give, in all periods.
SELECT taxi_type, pickup_datetime, dropoff_datetime, seconds / 60 AS trip_duration_mins,
       trip_distance,
       pulocationid, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       dolocationid, target.borough AS dropoff_borough, target.zone AS dropoff_zone,
       passengers AS passenger_count, fare_amount, tip_amount, total_amount,
       round(10000 * round(tip_amount * 100) / round(fare_amount * 100)) / 100 + 0 AS tip_pct,
       payment AS payment_type,
       hour(pickup_datetime)::INTEGER AS pickup_hour,
       (dayofweek(pickup_datetime) + 1)::INTEGER AS pickup_day_of_week,
       isodow(pickup_datetime) >= 6 AS is_weekend,
       hour(pickup_datetime) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour,
       year, month
FROM {judged_rows}
LEFT JOIN zone_lookup origin ON origin.locationid = pulocationid
LEFT JOIN zone_lookup target ON target.locationid = dolocationid
WHERE copy_number = 1 AND NOT is_bad
