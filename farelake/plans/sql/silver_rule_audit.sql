WITH judged AS (
    SELECT year, month, taxi_type,
           count(*) OVER (PARTITION BY year, month, taxi_type) AS partition_rows,
           fare_amount NOT BETWEEN 3 AND 500 AS breaks_fare,
           trip_distance NOT BETWEEN 0.1 AND 200 AS breaks_distance,
           NOT (pulocationid BETWEEN 1 AND 263 AND dolocationid BETWEEN 1 AND 263)
               AS breaks_location,
           taxi_type = 'yellow' AND (passenger_count BETWEEN 1 AND 8) IS NOT TRUE
               AS breaks_passengers,
           strftime(pickup_datetime, '%Y-%m') <> year || '-' || month AS breaks_period,
           minutes NOT BETWEEN 1 AND 240 AS breaks_duration,
           abs(trip_duration_mins - minutes) >= 0.015 AS stale_trip_duration_mins,
           pickup_hour <> hour(pickup_datetime) AS stale_pickup_hour,
           pickup_day_of_week <> dayofweek(pickup_datetime) + 1 AS stale_pickup_day_of_week,
           is_weekend <> (isodow(pickup_datetime) >= 6) AS stale_is_weekend,
           is_rush_hour <> (hour(pickup_datetime) IN (7, 8, 9, 17, 18, 19)) AS stale_is_rush_hour,
           coalesce(abs(tip_pct - rate) >= 0.015, tip_pct IS DISTINCT FROM rate) AS stale_tip_pct
    FROM (
        SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) / 60 AS minutes,
               if(fare_amount > 0, round(100 * tip_amount / fare_amount, 2), 0) AS rate
        FROM trip_history
    )
)
SELECT year, month, taxi_type, finding, count(*) AS row_count, partition_rows
FROM (UNPIVOT judged ON COLUMNS('^(breaks|stale)_') INTO NAME finding VALUE applies)
WHERE applies GROUP BY ALL
