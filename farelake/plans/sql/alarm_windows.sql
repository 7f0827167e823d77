-- Every window of every alarm from 2026-04-17 until 2026-05-01, with or without data.
WITH alarms AS (
    SELECT DISTINCT rule_name, resource_name, period_seconds, missing_breaches FROM {watched_samples}
),
numbered AS (
    SELECT *, unnest(range(ceil(epoch(TIMESTAMP '2026-04-17') / period_seconds)::BIGINT,
                           ceil(epoch(TIMESTAMP '2026-05-01') / period_seconds)::BIGINT)) AS n
    FROM alarms
),
spine AS (SELECT *, make_timestamp(n * period_seconds * 1000000) AS window_start FROM numbered)
SELECT rule_name, resource_name, n, window_start,
       window_start + to_seconds(period_seconds) AS window_end, state IS NOT NULL AS has_data,
       coalesce(state = 'ALARM', missing_breaches) AS breaches
FROM spine LEFT JOIN {metric_alarms} USING (rule_name, resource_name, window_start)
