SELECT taxi_type, pulocationid, date_trunc('hour', pickup_datetime) AS hour_start,
       count(DISTINCT (pickup_datetime, dropoff_datetime, dolocationid)) AS trip_count
FROM {judged_rows} WHERE NOT bad_field AND NOT bad_location GROUP BY ALL
