SELECT metric_name, resource_name, period_seconds,
       time_bucket(to_seconds(period_seconds), sampled_at, TIMESTAMP '1970-01-01') AS window_start,
       count(*) AS sample_count, sum(metric_value) AS value_sum, max(metric_value) AS value_max,
       avg(metric_value) AS value_mean
FROM (SELECT *, unnest([300, 3600, 86400]) AS period_seconds FROM metric_samples)
WHERE metric_value IS NOT NULL
GROUP BY ALL
