SELECT taxi_type, pickup_datetime, pulocationid, dolocationid, fare_amount,
       count(*) OVER route AS route_trips, avg(fare_amount) OVER route AS route_avg_fare,
       (fare_amount - route_avg_fare) / nullif(stddev_pop(fare_amount) OVER route, 0) AS z_score
FROM {paid_trips}
WINDOW route AS (PARTITION BY pulocationid, dolocationid)
QUALIFY route_trips >= 5 AND min(fare_amount) OVER route < max(fare_amount) OVER route
    AND abs(round(z_score, 2)) > 2
