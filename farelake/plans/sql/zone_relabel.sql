SELECT year, month, taxi_type, count(*) AS row_count,
       count(*) FILTER (
           pickup_borough IS DISTINCT FROM origin.borough
           OR pickup_zone IS DISTINCT FROM origin.zone
           OR dropoff_borough IS DISTINCT FROM target.borough
           OR dropoff_zone IS DISTINCT FROM target.zone
       ) AS changed_rows,
       count(DISTINCT origin.zone) AS pickup_zones
FROM trip_history
LEFT JOIN zone_lookup origin ON origin.locationid = pulocationid
LEFT JOIN zone_lookup target ON target.locationid = dolocationid
GROUP BY ALL
