WITH ends AS (
    SELECT pulocationid AS location_id, pickup_datetime AS moment, -1 AS change FROM trip_history
    UNION ALL SELECT dolocationid, dropoff_datetime, 1 FROM trip_history
),
counts AS (
    SELECT location_id, hour(moment)::INTEGER AS hour_of_day,
           count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
           sum(change)::BIGINT AS net_arrivals
    FROM ends GROUP BY ALL
)
SELECT *,
       (sum(net_arrivals) OVER (PARTITION BY location_id ORDER BY hour_of_day))::BIGINT
           AS running_net
FROM counts
