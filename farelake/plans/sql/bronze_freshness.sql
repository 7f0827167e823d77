SELECT expected.bucket_name, year, month, count(object_key) AS version_count,
       max(last_modified) AS newest_modified,
       (epoch_us(TIMESTAMP '2026-05-01 06:00') - epoch_us(newest_modified)) / 3.6e9 AS age_hours,
       CASE WHEN age_hours > 26 THEN 'stale' WHEN age_hours <= 26 THEN 'fresh' ELSE 'missing' END
           AS status
FROM {bucket_periods} expected
LEFT JOIN bronze_objects listed
    ON listed.bucket_name = expected.bucket_name AND starts_with(object_key, key_prefix)
GROUP BY 1, 2, 3
