SELECT pickup_borough, taxi_type, year, month, count(*) AS trip_count,
       quantile_cont(fare_amount, 0.25) AS fare_p25, quantile_cont(fare_amount, 0.5) AS fare_p50,
       quantile_cont(fare_amount, 0.75) AS fare_p75, quantile_cont(fare_amount, 0.95) AS fare_p95
FROM {paid_trips} GROUP BY ALL
