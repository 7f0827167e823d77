SELECT pickup_borough, dropoff_borough, taxi_type, year, month, count(*) AS trip_count,
       round(avg(round(fare_amount * 100))) / 100 AS avg_fare,
       round(avg(round(trip_distance * 100))) / 100 AS avg_distance,
       round(avg(trip_duration_mins * 100)) / 100 AS avg_duration,
       sum(round(fare_amount * 100)) / 100 AS total_revenue,
       round(avg(round(tip_pct * 100))) / 100 AS avg_tip_pct,
       round(10000 * count(*) FILTER (is_rush_hour) / count(*)) / 100 AS rush_hour_pct,
       pickup_borough <> dropoff_borough AS is_cross_borough
FROM {paid_trips}
WHERE (pickup_borough || dropoff_borough) IS NOT NULL
GROUP BY ALL
