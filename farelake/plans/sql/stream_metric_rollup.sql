WITH samples AS (
    SELECT *, if(received_at <= sampled_at + INTERVAL 1 HOUR, metric_value, NULL) AS timely
    FROM metric_samples WHERE metric_value IS NOT NULL
)
SELECT metric_name, resource_name, time_bucket(INTERVAL 5 MINUTE, sampled_at) AS window_start,
       count(timely) AS sample_count, count(*) - count(timely) AS late_count,
       sum(timely) AS value_sum, max(timely) AS value_max, avg(timely) AS value_mean
FROM samples GROUP BY ALL
