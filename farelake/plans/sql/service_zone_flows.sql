WITH flows AS (
    SELECT year, month, taxi_type, origin.service_zone AS pickup_service,
           target.service_zone AS dropoff_service, count(*) AS trip_count,
           sum(fare_amount) AS total_fare, avg(trip_distance) AS avg_distance_miles
    FROM {paid_trips}
    LEFT JOIN zone_lookup origin ON origin.locationid = pulocationid
    LEFT JOIN zone_lookup target ON target.locationid = dolocationid
    GROUP BY ALL
)
SELECT *,
       100 * total_fare / sum(total_fare) OVER (PARTITION BY year, month, taxi_type)
           AS revenue_share_pct
FROM flows
