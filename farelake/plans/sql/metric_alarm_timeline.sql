SELECT rule_name, resource_name, window_start, has_data, if(breaches, 'ALARM', 'OK') AS state
FROM {alarm_windows}
