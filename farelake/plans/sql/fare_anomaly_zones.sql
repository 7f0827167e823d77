WITH zones AS (
    SELECT year, month, pickup_borough, pickup_zone, taxi_type,
           round(avg(round(avg_fare * 100))) / 100 AS zone_avg_fare,
           sum(trip_count)::BIGINT AS trips
    FROM {mart_fare_analysis} GROUP BY ALL
),
scores AS (
    SELECT *, (zone_avg_fare - city_avg_fare) / nullif(city_stddev_fare, 0) AS z
    FROM zones JOIN {city_fare_stats} USING (year, month)
    WHERE (year, month) = ('2026', '01')
)
SELECT pickup_borough, pickup_zone, taxi_type, zone_avg_fare,
       round(city_avg_fare, 2) AS city_avg_fare, round(z, 2) AS z_score, trips AS total_trips,
       if(z > 0, 'HIGH — possible surge or long-distance zone',
          'LOW — possible short-trip or flat-rate zone') AS anomaly_flag
FROM scores
WHERE abs(z) > 2
ORDER BY -abs(z_score), pickup_borough, pickup_zone, taxi_type
LIMIT 25
