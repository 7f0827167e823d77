WITH expected AS (SELECT *, unnest(['yellow', 'green', 'fhv']) AS taxi_type FROM {bucket_periods}),
files AS (
    SELECT expected.bucket_name, year, month, taxi_type,
           if(count(object_key) > 0, 'success', 'not_found') AS status,
           count(object_key) AS version_count,
           last(size_bytes ORDER BY last_modified, version_id) AS size_bytes,
           max(last_modified) AS last_modified
    FROM expected
    LEFT JOIN bronze_objects listed
        ON listed.bucket_name = expected.bucket_name
        AND object_key = key_prefix || 'source=' || taxi_type || '/data.parquet'
    GROUP BY 1, 2, 3, 4
)
SELECT *, (count(size_bytes) OVER feeds)::INTEGER AS period_success,
       (3 - count(size_bytes) OVER feeds)::INTEGER AS period_not_found
FROM files
WINDOW feeds AS (PARTITION BY bucket_name, year, month)
