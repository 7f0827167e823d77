WITH least AS (
    SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS seconds
    FROM (FROM trip_history UNION ALL BY NAME FROM trip_provisional)
    QUALIFY row_number() OVER (
        PARTITION BY taxi_type, year, month, pickup_datetime, dropoff_datetime,
                     pulocationid, dolocationid
        ORDER BY fare_amount, tip_amount, total_amount, trip_distance, passenger_count, payment_type
    ) = 1
)
SELECT taxi_type, pickup_datetime, dropoff_datetime, seconds / 60 AS trip_duration_mins,
       trip_distance,
       pulocationid, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       dolocationid, target.borough AS dropoff_borough, target.zone AS dropoff_zone,
       passenger_count, fare_amount, tip_amount, total_amount,
       round(10000 * round(tip_amount * 100) / round(fare_amount * 100)) / 100 + 0 AS tip_pct,
       payment_type,
       hour(pickup_datetime)::INTEGER AS pickup_hour,
       (dayofweek(pickup_datetime) + 1)::INTEGER AS pickup_day_of_week,
       isodow(pickup_datetime) >= 6 AS is_weekend,
       hour(pickup_datetime) IN (7, 8, 9, 17, 18, 19) AS is_rush_hour,
       year, month
FROM least
LEFT JOIN zone_lookup origin ON origin.locationid = pulocationid
LEFT JOIN zone_lookup target ON target.locationid = dolocationid
WHERE (taxi_type = 'green' OR (taxi_type = 'yellow' AND passenger_count BETWEEN 1 AND 8))
  AND fare_amount BETWEEN 3 AND 500 AND trip_distance BETWEEN 0.1 AND 200
  AND pulocationid BETWEEN 1 AND 263 AND dolocationid BETWEEN 1 AND 263
  AND strftime(pickup_datetime, '%Y-%m') = year || '-' || month AND seconds BETWEEN 60 AND 14400
