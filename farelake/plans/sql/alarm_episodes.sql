WITH runs AS (
    SELECT *, count(*) FILTER (NOT breaches) OVER (PARTITION BY rule_name, resource_name ORDER BY n)
        AS calm_so_far
    FROM {alarm_windows}
)
SELECT rule_name, resource_name, min(window_start) AS started_at, max(window_end) AS ended_at,
       count(*) AS window_count, count(*) FILTER (NOT has_data) AS empty_windows,
       max(window_end) >= TIMESTAMP '2026-05-01' AS is_open
FROM runs WHERE breaches GROUP BY rule_name, resource_name, calm_so_far
