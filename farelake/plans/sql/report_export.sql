SELECT 'peak_demand_zones' AS report, count(*) AS row_count, 8 AS column_count,
       coalesce(sum(total_trips), 0)::BIGINT AS total_trips
FROM {peak_demand_zones}
UNION ALL SELECT 'fare_anomaly_zones', count(*), 8, coalesce(sum(total_trips), 0)::BIGINT
FROM {fare_anomaly_zones}
UNION ALL SELECT 'borough_revenue_matrix', count(*), 11, coalesce(sum(total_trips), 0)::BIGINT
FROM {borough_revenue_matrix}
UNION ALL SELECT 'tip_behaviour', count(*), 9, coalesce(sum(total_trips), 0)::BIGINT
FROM {tip_behaviour}
UNION ALL SELECT 'payment_method_shift', count(*), 11, coalesce(sum(total_trips), 0)::BIGINT
FROM {payment_method_shift}
