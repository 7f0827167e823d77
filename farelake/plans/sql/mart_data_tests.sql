WITH counted AS (
    SELECT 'mart_zone_hourly_demand' AS mart, count(*) AS rows_tested, unnest([
        ('not_null', 'trip_count', count(*) - count(trip_count)),
        ('not_null', 'avg_fare', count(*) - count(avg_fare)),
        ('not_null', 'pickup_hour', count(*) - count(pickup_hour)),
        ('expression', 'trip_count', count(*) FILTER (trip_count <= 0)),
        ('expression', 'avg_fare', count(*) FILTER (avg_fare < 3)),
        ('expression', 'pickup_hour', count(*) FILTER (pickup_hour NOT BETWEEN 0 AND 23))
    ]) AS test
    FROM {mart_zone_hourly_demand}
    UNION ALL
    SELECT 'mart_fare_analysis', count(*), unnest([
        ('expression', 'avg_tip_pct', count(*) FILTER (avg_tip_pct < 0)),
        ('expression', 'pct_trips_with_tip',
         count(*) FILTER (pct_trips_with_tip NOT BETWEEN 0 AND 100))
    ])
    FROM {mart_fare_analysis}
    UNION ALL
    SELECT 'mart_payment_trends', count(*), unnest([
        ('not_null', 'payment_label', count(*) - count(payment_label)),
        ('accepted_values', 'payment_label', count(*) FILTER (payment_label NOT IN (
            'credit_card', 'cash', 'no_charge', 'dispute', 'unknown', 'voided_trip', 'other'))),
        ('expression', 'payment_share_pct',
         count(*) FILTER (payment_share_pct NOT BETWEEN 0 AND 100))
    ])
    FROM {mart_payment_trends}
    UNION ALL
    SELECT 'mart_borough_comparison', count(*), unnest([
        ('not_null', 'trip_count', count(*) - count(trip_count)),
        ('not_null', 'is_cross_borough', count(*) - count(is_cross_borough)),
        ('expression', 'trip_count', count(*) FILTER (trip_count <= 0))
    ])
    FROM {mart_borough_comparison}
)
SELECT mart, test[1] AS test_kind, test[2] AS column_name, rows_tested,
       test[3] AS violations, test[3] = 0 AS passed
FROM counted
