SELECT year, month,
       CASE grouping(pickup_borough, pickup_zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough'
            ELSE 'city' END AS grain,
       pickup_borough, pickup_zone, count(*) AS trip_count, sum(fare_amount) AS total_fare,
       coalesce(sum(tip_amount), 0) AS total_tips, avg(fare_amount) AS avg_fare,
       sum(fare_amount) / sum(trip_distance) AS fare_per_mile
FROM {paid_trips}
GROUP BY year, month, ROLLUP (pickup_borough, pickup_zone)
