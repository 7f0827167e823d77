WITH counts AS (
    SELECT pulocationid, date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trip_count
    FROM trip_history GROUP BY ALL
),
echoes AS (
    SELECT pulocationid, hour_start + to_days(unnest([7, 14, 21, 28])) AS hour_start,
           trip_count AS earlier
    FROM counts
)
SELECT pulocationid, hour_start, trip_count, coalesce(sum(earlier), 0) / 4 AS expected_trips,
       (trip_count - expected_trips) / sqrt(expected_trips + 1) AS spike_score
FROM counts LEFT JOIN echoes USING (pulocationid, hour_start)
WHERE hour_start::DATE >= (SELECT min(pickup_datetime)::DATE + 28 FROM trip_history)
GROUP BY 1, 2, 3
HAVING spike_score > 3
