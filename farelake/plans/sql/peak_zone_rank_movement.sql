WITH ranked AS (
    SELECT taxi_type, is_rush_hour, year, month,
           (row_number() OVER (PARTITION BY taxi_type, is_rush_hour, year, month
                               ORDER BY count(*) DESC, pulocationid))::INTEGER AS zone_rank,
           pulocationid, count(*) AS trip_count,
           dense_rank() OVER (PARTITION BY taxi_type, is_rush_hour ORDER BY year, month) AS n
    FROM trip_history GROUP BY taxi_type, is_rush_hour, year, month, pulocationid
),
earlier AS (
    SELECT taxi_type, is_rush_hour, pulocationid, n + 1 AS n, zone_rank AS previous_rank FROM ranked
)
SELECT ranked.* EXCLUDE (n), previous_rank, previous_rank - zone_rank AS rank_gain
FROM ranked LEFT JOIN earlier USING (taxi_type, is_rush_hour, pulocationid, n)
WHERE zone_rank <= 10
