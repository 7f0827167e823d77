WITH reloaded AS MATERIALIZED {reloaded_history}
SELECT *, failed_tests = 0 AND total_trips IS NOT DISTINCT FROM silver_rows AS succeeded
FROM (
    WITH trip_history AS (SELECT * FROM reloaded)
    SELECT '2026' AS year, '02' AS month,
           (SELECT count(DISTINCT taxi_type) FROM {all_feed_trips} feeds
            WHERE feeds.year = '2026' AND feeds.month = '02')::INTEGER AS feeds_landed,
           (SELECT count(*) FROM reloaded
            WHERE reloaded.year = '2026' AND reloaded.month = '02') AS silver_rows,
           (SELECT count(*) FROM reloaded) AS silver_rows_total,
           count(*) AS row_count, sum(trip_count)::BIGINT AS total_trips,
           ((SELECT count(*) FROM {staging_data_tests} WHERE NOT passed)
            + (SELECT count(*) FROM {mart_data_tests} WHERE NOT passed))::INTEGER AS failed_tests
    FROM {mart_zone_hourly_demand} mart
    WHERE mart.year = '2026' AND mart.month = '02'
)
WHERE feeds_landed > 0
