WITH waits AS (
    SELECT ended.dolocationid, hour(ended.dropoff_datetime)::INTEGER AS dropoff_hour,
           (epoch_us(begun.pickup_datetime) - epoch_us(ended.dropoff_datetime)) / 1e6 AS seconds
    FROM trip_history ended
    ASOF LEFT JOIN trip_history begun
        ON begun.pulocationid = ended.dolocationid AND ended.dropoff_datetime < begun.pickup_datetime
)
SELECT dolocationid, dropoff_hour, count(*) AS dropoffs,
       count(*) FILTER (seconds <= 3600) AS matched,
       avg(seconds) FILTER (seconds <= 3600) AS avg_wait_seconds,
       max(seconds) FILTER (seconds <= 3600) AS max_wait_seconds
FROM waits GROUP BY ALL
