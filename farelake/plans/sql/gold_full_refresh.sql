WITH cells AS (
    SELECT 'mart_zone_hourly_demand' AS mart, year, month, trip_count FROM {mart_zone_hourly_demand}
    UNION ALL SELECT 'mart_fare_analysis', year, month, trip_count FROM {mart_fare_analysis}
    UNION ALL SELECT 'mart_payment_trends', year, month, trip_count FROM {mart_payment_trends}
    UNION ALL
    SELECT 'mart_borough_comparison', year, month, trip_count FROM {mart_borough_comparison}
)
SELECT mart, year, month, count(*) AS row_count, sum(trip_count)::BIGINT AS total_trips
FROM cells GROUP BY ALL
