WITH files AS (SELECT year, month, taxi_type, count(*) AS n FROM {all_feed_trips} GROUP BY ALL),
periods AS (SELECT year, month FROM files UNION SELECT '2026', '05'),
slots AS (SELECT *, unnest(['yellow', 'green', 'fhv']) AS taxi_type FROM periods)
SELECT year, month, taxi_type, if(n IS NULL, 'not_found', 'success') AS status,
       coalesce(n, 0) AS row_count,
       (count(n) OVER (PARTITION BY year, month))::INTEGER AS period_success,
       (3 - count(n) OVER (PARTITION BY year, month))::INTEGER AS period_not_found
FROM slots LEFT JOIN files USING (year, month, taxi_type)
