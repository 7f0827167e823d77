SELECT taxi_type, year, month, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       count(*) AS copies,
       min(fare_amount) FILTER (copy_number = 1 AND NOT isnan(fare_amount)) AS kept_fare,
       min(tip_amount) FILTER (copy_number = 1 AND NOT isnan(tip_amount)) AS kept_tip,
       count(*) FILTER (NOT bad_fare) AS valid_fare_copies,
       bool_or(NOT bad_fare) AND bool_or(copy_number = 1 AND bad_fare) AS loses_valid_fare
FROM {judged_rows} GROUP BY ALL HAVING count(*) > 1
