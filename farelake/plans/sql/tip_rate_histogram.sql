WITH bins AS (
    SELECT pickup_borough, is_rush_hour, least(floor(tip_pct / 5) * 5, 50)::INTEGER AS bin_start,
           count(*) AS trip_count
    FROM {paid_trips} WHERE payment_type = 1 AND tip_pct >= 0 GROUP BY ALL
)
SELECT *, 100 * trip_count / sum(trip_count) OVER segment AS share_pct,
       100 * sum(trip_count) OVER (segment ORDER BY bin_start) / sum(trip_count) OVER segment
           AS cumulative_pct
FROM bins
WINDOW segment AS (PARTITION BY pickup_borough, is_rush_hour)
