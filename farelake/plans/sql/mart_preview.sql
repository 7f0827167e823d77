SELECT * FROM {mart_zone_hourly_demand} ORDER BY ALL NULLS LAST LIMIT 10
