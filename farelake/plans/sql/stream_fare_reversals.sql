SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       abs(raw.fare_amount) AS fare_amount,
       count(*) FILTER (raw.fare_amount > 0) AS charge_rows,
       count(*) FILTER (raw.fare_amount < 0) AS reversal_rows,
       reversal_rows >= charge_rows AS fully_reversed
FROM {judged_rows} raw
WHERE taxi_type = 'yellow' AND NOT bad_field AND isfinite(raw.fare_amount)
GROUP BY 1, 2, 3, 4, 5
HAVING charge_rows > 0 AND reversal_rows > 0
