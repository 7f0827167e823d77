WITH days AS (
    SELECT pulocationid, pickup_datetime::DATE AS pickup_date, count(*) AS trip_count
    FROM trip_history GROUP BY ALL
)
SELECT today.*,
       sum(past.trip_count) FILTER (past.pickup_date > today.pickup_date - 7) / 7 AS avg_7d,
       min(100 * (today.trip_count - past.trip_count) / past.trip_count)
           FILTER (past.pickup_date = today.pickup_date - 7) AS week_change_pct,
       (sum(past.trip_count) FILTER (past.pickup_date >= date_trunc('month', today.pickup_date))
       )::BIGINT AS month_to_date
FROM days today
JOIN days past ON past.pulocationid = today.pulocationid
    AND past.pickup_date BETWEEN today.pickup_date - 31 AND today.pickup_date
GROUP BY 1, 2, 3
