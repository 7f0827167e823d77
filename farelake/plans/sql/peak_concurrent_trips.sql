WITH events AS (
    SELECT taxi_type, unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([1, -1]) AS change
    FROM trip_history WHERE dropoff_datetime > pickup_datetime
),
levels AS (
    SELECT *, sum(change) OVER (PARTITION BY taxi_type ORDER BY moment) AS under_way FROM events
)
SELECT taxi_type, moment::DATE AS pickup_date, count(*) AS trip_count,
       max(under_way)::BIGINT AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels WHERE change = 1 GROUP BY ALL
