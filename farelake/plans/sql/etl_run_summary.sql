SELECT resource_name, run_id, min(sampled_at) AS first_sample, max(sampled_at) AS last_sample,
       max(metric_value) FILTER (metric_name = 'etl_elapsed_ms') AS elapsed_ms,
       coalesce(sum(metric_value) FILTER (metric_name = 'etl_failed_tasks'), 0) AS failed_tasks,
       (elapsed_ms >= 2700000) IS TRUE AS is_slow
FROM metric_samples
WHERE metric_name IN ('etl_elapsed_ms', 'etl_failed_tasks')
  AND run_id IS NOT NULL AND metric_value IS NOT NULL
GROUP BY 1, 2
