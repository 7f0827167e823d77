WITH cells AS (
    SELECT taxi_type, year, month,
           unnest(['fare_amount', 'tip_amount', 'total_amount', 'trip_distance', 'passenger_count',
                   'pulocationid', 'dolocationid', 'payment_type']) AS column_name,
           unnest([fare_amount, tip_amount, total_amount, trip_distance, passenger_count,
                   pulocationid, dolocationid, payment_type]) AS cell
    FROM {raw_rows}
),
numbers AS (SELECT *, if(isfinite(cell), cell, NULL) AS x FROM cells)
SELECT taxi_type, year, month, column_name, count(*) AS row_count,
       count(*) - count(x) AS missing_count, count(*) FILTER (x = 0) AS zero_count,
       count(*) FILTER (x < 0) AS negative_count, count(DISTINCT x) AS distinct_count,
       min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value
FROM numbers GROUP BY ALL
