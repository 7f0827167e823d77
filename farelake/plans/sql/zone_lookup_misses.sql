WITH ends AS (
    SELECT taxi_type, unnest(['pickup', 'dropoff']) AS trip_end,
           unnest([pulocationid, dolocationid]) AS location_id,
           count(*) OVER (PARTITION BY taxi_type) AS feed_rows
    FROM {all_feed_trips}
)
SELECT taxi_type, trip_end, location_id, count(*) AS row_count,
       100 * count(*) / min(feed_rows) AS pct_of_feed
FROM ends ANTI JOIN zone_lookup ON locationid = location_id
WHERE location_id IS NOT NULL
GROUP BY ALL
