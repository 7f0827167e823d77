SELECT taxi_type, file_period, pickup_period,
       if(pickup_period < file_period, 'late', 'early') AS direction, count(*) AS row_count,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM {raw_rows} WHERE pickup_period <> file_period GROUP BY ALL
