SELECT year, month, taxi_type, count(*) AS row_count, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup, year = '2026' AS is_new
FROM trip_history GROUP BY ALL
