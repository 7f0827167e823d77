-- Raw rows with their rank among the copies of their trip, and a flag for each broken rule.
SELECT *,
       row_number() OVER (
           PARTITION BY taxi_type, year, month, pickup_datetime, dropoff_datetime,
                        pulocationid, dolocationid
           ORDER BY fare_amount, tip_amount, total_amount, trip_distance, passengers, payment
       ) AS copy_number,
       seconds IS NULL OR pulocationid IS NULL OR dolocationid IS NULL AS bad_field,
       (fare_amount BETWEEN 3 AND 500) IS NOT TRUE AS bad_fare,
       (trip_distance BETWEEN 0.1 AND 200) IS NOT TRUE AS bad_distance,
       (pulocationid BETWEEN 1 AND 263 AND dolocationid BETWEEN 1 AND 263) IS NOT TRUE
           AS bad_location,
       taxi_type = 'yellow' AND (passengers BETWEEN 1 AND 8) IS NOT TRUE AS bad_passengers,
       pickup_period IS DISTINCT FROM file_period AS bad_period,
       (seconds BETWEEN 60 AND 14400) IS NOT TRUE AS bad_duration,
       bad_fare OR bad_distance OR bad_location OR bad_passengers OR bad_period OR bad_duration
           AS is_bad
FROM {raw_rows}
