SELECT year, month, taxi_type, count(*) AS row_count,
       sum(round(fare_amount * 100)) / 100 AS total_fare
FROM {reloaded_history} GROUP BY ALL
