SELECT year, month, borough AS pickup_borough,
       count(*) FILTER (taxi_type = 'yellow') AS yellow_trips,
       count(*) FILTER (taxi_type = 'green') AS green_trips,
       count(*) FILTER (taxi_type = 'fhv') AS fhv_trips,
       100 * yellow_trips / count(*) AS yellow_pct, 100 * green_trips / count(*) AS green_pct,
       100 * fhv_trips / count(*) AS fhv_pct
FROM (SELECT DISTINCT * FROM {all_feed_trips})
LEFT JOIN zone_lookup ON locationid = pulocationid
WHERE strftime(pickup_datetime, '%Y-%m') = year || '-' || month
GROUP BY 1, 2, 3
