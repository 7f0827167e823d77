SELECT rule_name, resource_name, max(window_start) AS latest_window,
       arg_max(verdicts.state, window_start) AS state,
       count(*) FILTER (verdicts.state = 'ALARM') AS breach_windows,
       max(window_start) FILTER (verdicts.state = 'ALARM') AS last_breach
FROM {metric_alarms} verdicts GROUP BY ALL
