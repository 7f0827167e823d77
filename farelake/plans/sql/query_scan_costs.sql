WITH days AS (
    SELECT resource_name, sampled_at::DATE AS day, count(*) AS query_count,
           count(*) FILTER (metric_value >= pow(1024, 3)) AS queries_at_limit,
           sum(metric_value) AS bytes_scanned, 5 * bytes_scanned / pow(1024, 4) AS cost
    FROM metric_samples
    WHERE metric_name = 'query_bytes_scanned' AND metric_value IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
       sum(cost) OVER (PARTITION BY resource_name, date_trunc('month', day) ORDER BY day)
           AS cost_month_to_date
FROM days
