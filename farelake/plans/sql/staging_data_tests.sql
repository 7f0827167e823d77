WITH counted AS (
    SELECT unnest([
        ('not_null', 'taxi_type', count(*) - count(taxi_type)),
        ('not_null', 'pickup_datetime', count(*) - count(pickup_datetime)),
        ('not_null', 'fare_amount', count(*) - count(fare_amount)),
        ('not_null', 'trip_distance_miles', count(*) - count(trip_distance)),
        ('not_null', 'pickup_location_id', count(*) - count(pulocationid)),
        ('accepted_values', 'taxi_type', count(*) FILTER (taxi_type NOT IN ('yellow', 'green'))),
        ('accepted_values', 'payment_type', count(*) FILTER (payment_type NOT BETWEEN 1 AND 6)),
        ('expression', 'fare_amount', count(*) FILTER (fare_amount < 3)),
        ('expression', 'trip_distance_miles', count(*) FILTER (trip_distance <= 0)),
        ('expression', 'pickup_location_id', count(*) FILTER (pulocationid NOT BETWEEN 1 AND 263)),
        ('assertion', 'fare_amount',
         count(*) FILTER (fare_amount < 3 AND taxi_type IN ('yellow', 'green'))),
        ('assertion', 'trip_duration_mins',
         count(*) FILTER (trip_duration_mins NOT BETWEEN 1 AND 240)),
        ('assertion', 'tip_pct', count(*) FILTER (tip_pct < 0))
    ]) AS test
    FROM {paid_trips}
)
SELECT test[1] AS test_kind, test[2] AS column_name, test[3] AS violations, test[3] = 0 AS passed
FROM counted
