-- Each sample with every usable rule that watches its metric.
SELECT *
FROM metric_samples JOIN alarm_rules USING (metric_name)
WHERE statistic IN ('sum', 'max', 'mean') AND comparison IN ('>=', '<') AND period_seconds > 0
