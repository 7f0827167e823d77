SELECT resource_name, sampled_at::DATE AS day,
       sum(if(metric_name = 'ingest_invocations', metric_value, 0)) AS invocations,
       sum(if(metric_name = 'ingest_errors', metric_value, 0)) AS errors,
       avg(metric_value) FILTER (metric_name = 'ingest_duration_ms') AS avg_duration_ms,
       max(metric_value) FILTER (metric_name = 'ingest_duration_ms') AS max_duration_ms,
       100 * errors / nullif(invocations, 0) AS error_pct
FROM metric_samples
WHERE metric_name IN ('ingest_invocations', 'ingest_errors', 'ingest_duration_ms')
  AND metric_value IS NOT NULL
GROUP BY 1, 2
