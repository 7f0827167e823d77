-- Tests that no row can violate, such as a count above 0, are left out.
WITH offenders AS (
    SELECT 'staged_trips' AS table_name, *, unnest([
        ('accepted_values', 'taxi_type', taxi_type, NULL::DOUBLE,
         taxi_type NOT IN ('yellow', 'green')),
        ('accepted_values', 'payment_type', NULL, payment_type, payment_type NOT BETWEEN 1 AND 6),
        ('expression', 'fare_amount', NULL, fare_amount, fare_amount < 3),
        ('expression', 'pickup_location_id', NULL, pickup_location_id,
         pickup_location_id NOT BETWEEN 1 AND 263),
        ('assertion', 'fare_amount', NULL, fare_amount,
         fare_amount < 3 AND taxi_type IN ('yellow', 'green')),
        ('assertion', 'trip_duration_mins', NULL, trip_duration_mins,
         trip_duration_mins NOT BETWEEN 1 AND 240),
        ('assertion', 'tip_pct', NULL, tip_pct, tip_pct < 0)
    ]) AS test
    FROM {staged_trips}
    UNION ALL BY NAME
    SELECT 'mart_zone_hourly_demand' AS table_name, *, unnest([
        ('expression', 'avg_fare', NULL::VARCHAR, avg_fare, avg_fare < 3),
        ('expression', 'pickup_hour', NULL, pickup_hour, pickup_hour NOT BETWEEN 0 AND 23)
    ]) AS test
    FROM {mart_zone_hourly_demand}
    UNION ALL BY NAME
    SELECT 'mart_fare_analysis' AS table_name, *,
           ('expression', 'avg_tip_pct', NULL::VARCHAR, avg_tip_pct, avg_tip_pct < 0) AS test
    FROM {mart_fare_analysis}
)
SELECT table_name, test[1] AS test_kind, test[2] AS column_name, test[3] AS offending_text,
       test[4] AS offending_number, year, month, taxi_type, pickup_datetime, dropoff_datetime,
       pickup_location_id, dropoff_location_id, pickup_borough, pickup_zone, dropoff_borough,
       pickup_hour, pickup_day_of_week, is_weekend, is_rush_hour, payment_type
FROM offenders WHERE test[5]
