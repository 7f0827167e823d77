SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       count(DISTINCT (taxi_type, year, month)) AS file_count, count(*) AS row_count,
       count(DISTINCT taxi_type) = 2 AS in_both_feeds,
       min(file_period) AS first_period, max(file_period) AS last_period
FROM {judged_rows} WHERE NOT bad_field GROUP BY ALL HAVING file_count > 1
