SELECT as_of, (SELECT max(pickup_datetime) FROM trip_history) AS latest_pickup,
       (epoch_us(as_of) - (SELECT epoch_us(max(pickup_datetime)) FROM trip_history)) / 3.6e9
           AS age_hours,
       CASE WHEN as_of - INTERVAL 25 HOUR <= ANY (SELECT pickup_datetime FROM trip_history)
                THEN 'pass'
            WHEN as_of - INTERVAL 48 HOUR <= ANY (SELECT pickup_datetime FROM trip_history)
                THEN 'warn'
            ELSE 'error' END AS status
FROM generate_series(TIMESTAMP '2026-02-03 06:00', TIMESTAMP '2026-02-05 06:00', INTERVAL 1 DAY)
    AS times(as_of)
