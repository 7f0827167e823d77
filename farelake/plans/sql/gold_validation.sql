WITH periods AS (SELECT year, month FROM trip_history UNION SELECT '2026', '03'),
mart AS (
    SELECT year, month, count(*) AS cells, sum(trip_count)::BIGINT AS total_trips
    FROM {mart_zone_hourly_demand} GROUP BY ALL
),
staged AS (SELECT year, month, count(*) AS trips FROM {paid_trips} GROUP BY ALL)
SELECT year, month, coalesce(cells, 0) AS row_count, total_trips,
       coalesce(trips, 0) AS staged_trips, (total_trips = trips) IS TRUE AS is_valid
FROM periods LEFT JOIN mart USING (year, month) LEFT JOIN staged USING (year, month)
