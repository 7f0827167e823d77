WITH speeds AS (
    SELECT pulocationid, dolocationid, is_rush_hour, count(*) AS trips,
           60 * sum(trip_distance) / sum(trip_duration_mins) AS mph
    FROM trip_history
    WHERE trip_distance > 0 AND trip_duration_mins BETWEEN 1 AND 240 AND NOT is_weekend
    GROUP BY ALL
)
SELECT pulocationid, dolocationid, rush.trips AS rush_trips, calm.trips AS offpeak_trips,
       rush.mph AS rush_mph, calm.mph AS offpeak_mph, calm.mph / rush.mph AS slowdown_ratio
FROM speeds rush JOIN speeds calm USING (pulocationid, dolocationid)
WHERE rush.is_rush_hour AND NOT calm.is_rush_hour
