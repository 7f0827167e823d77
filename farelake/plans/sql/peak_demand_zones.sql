WITH zone_hours AS (
    SELECT is_rush_hour, pickup_borough, pickup_zone, pickup_hour, taxi_type,
           sum(trip_count)::BIGINT AS total_trips,
           round(avg(round(avg_fare * 100))) / 100 AS fare,
           sum(round(total_revenue * 100)) / 100 AS revenue
    FROM {mart_zone_hourly_demand}
    WHERE (year, month) = ('2026', '01')
    GROUP BY ALL
)
SELECT (row_number() OVER busiest)::INTEGER AS rank, pickup_borough, pickup_zone, taxi_type,
       if(is_rush_hour, 'Rush Hour (7-9am, 5-7pm)', 'Off-Peak') AS time_segment,
       total_trips, fare AS avg_fare, revenue AS total_revenue
FROM zone_hours
WINDOW busiest AS (
    PARTITION BY is_rush_hour
    ORDER BY -total_trips, pickup_borough, pickup_zone, pickup_hour, taxi_type
)
QUALIFY rank <= 10
ORDER BY NOT is_rush_hour, rank
