SELECT pickup_borough, dropoff_borough, taxi_type,
       if(is_cross_borough, 'Cross-Borough', 'Within Borough') AS trip_type,
       trip_count AS total_trips,
       round(10000 * trip_count / sum(trip_count) OVER feed) / 100 AS pct_of_all_trips,
       avg_fare, avg_distance AS avg_distance_miles, avg_duration AS avg_duration_mins,
       avg_tip_pct, total_revenue
FROM {mart_borough_comparison}
WHERE (year, month) = ('2026', '01')
WINDOW feed AS (PARTITION BY taxi_type)
ORDER BY total_trips DESC
