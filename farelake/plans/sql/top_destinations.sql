WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trip_count, avg(fare_amount) AS avg_fare
    FROM {paid_trips} GROUP BY ALL
)
SELECT pulocationid,
       (row_number() OVER (origin ORDER BY trip_count DESC, dolocationid))::INTEGER
           AS destination_rank,
       dolocationid, zone AS dropoff_zone, trip_count,
       100 * trip_count / sum(trip_count) OVER origin AS share_pct, avg_fare
FROM routes LEFT JOIN zone_lookup ON locationid = dolocationid
WINDOW origin AS (PARTITION BY pulocationid)
QUALIFY destination_rank <= 5
