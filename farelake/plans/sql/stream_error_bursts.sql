WITH errors AS (
    SELECT *, sampled_at > lag(sampled_at) OVER series + INTERVAL 1800 SECOND AS follows_quiet
    FROM metric_samples
    WHERE metric_name IN ('ingest_errors', 'etl_failed_tasks') AND metric_value >= 1
    WINDOW series AS (PARTITION BY metric_name, resource_name ORDER BY sampled_at)
),
numbered AS (
    SELECT *, count(*) FILTER (follows_quiet) OVER (
        PARTITION BY metric_name, resource_name ORDER BY sampled_at
    ) AS burst
    FROM errors
)
SELECT metric_name, resource_name, min(sampled_at) AS first_at, max(sampled_at) AS last_at,
       count(*) AS sample_count, sum(metric_value) AS error_total
FROM numbered GROUP BY metric_name, resource_name, burst
