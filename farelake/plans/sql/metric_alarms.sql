SELECT rule_name, resource_name,
       time_bucket(to_seconds(period_seconds), sampled_at, TIMESTAMP '1970-01-01') AS window_start,
       count(*) AS sample_count,
       CASE statistic WHEN 'sum' THEN sum(metric_value) WHEN 'max' THEN max(metric_value)
            ELSE avg(metric_value) END AS statistic_value,
       if((statistic_value >= threshold) = (comparison = '>='), 'ALARM', 'OK') AS state
FROM {watched_samples}
WHERE metric_value IS NOT NULL
GROUP BY 1, 2, 3, statistic, comparison, threshold
