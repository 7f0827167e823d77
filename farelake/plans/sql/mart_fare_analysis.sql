SELECT pickup_borough, pickup_zone, taxi_type, payment_type, is_rush_hour, is_weekend, year, month,
       count(*) AS trip_count,
       round(avg(round(fare_amount * 100))) / 100 AS avg_fare,
       min(fare_amount) AS min_fare, max(fare_amount) AS max_fare,
       round(avg(round(tip_pct * 100))) / 100 AS avg_tip_pct,
       round(avg(round(tip_pct * 100)) FILTER (tip_amount > 0)) / 100 AS avg_tip_pct_when_tipped,
       round(10000 * count(*) FILTER (tip_amount > 0) / count(*)) / 100 AS pct_trips_with_tip,
       sum(round(fare_amount * 100)) / 100 AS total_fare_revenue,
       sum(round(tip_amount * 100)) / 100 AS total_tip_revenue,
       sum(round(total_amount * 100)) / 100 AS total_revenue
FROM {paid_trips} GROUP BY ALL
