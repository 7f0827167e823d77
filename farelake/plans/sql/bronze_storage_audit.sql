WITH versions AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY bucket_name, object_key ORDER BY last_modified DESC, version_id DESC
           ) > 1 AS is_superseded,
           NOT regexp_full_match(
               object_key,
               'year=[0-9]{4}/month=(0[1-9]|1[0-2])/source=(yellow|green|fhv)/data[.]parquet'
           ) AS is_stray,
           storage_class = 'standard'
               AND last_modified < TIMESTAMP '2026-05-01 06:00:00' - INTERVAL 90 DAY AS is_due
    FROM bronze_objects
)
SELECT bucket_name, count(DISTINCT object_key) AS object_count, count(*) AS version_count,
       sum(size_bytes)::BIGINT AS total_bytes,
       sum(if(is_superseded, size_bytes, 0))::BIGINT AS superseded_bytes,
       sum(if(is_stray, size_bytes, 0))::BIGINT AS stray_bytes,
       sum(if(is_due, size_bytes, 0))::BIGINT AS archive_due_bytes
FROM versions GROUP BY ALL
