WITH grid AS (
    SELECT borough, unnest(range(24))::INTEGER AS clock
    FROM (SELECT DISTINCT pickup_borough AS borough FROM trip_history)
)
SELECT borough AS pickup_borough, clock AS pickup_hour,
       count(*) FILTER (isodow(pickup_datetime) = 7) AS sun_trips,
       count(*) FILTER (isodow(pickup_datetime) = 1) AS mon_trips,
       count(*) FILTER (isodow(pickup_datetime) = 2) AS tue_trips,
       count(*) FILTER (isodow(pickup_datetime) = 3) AS wed_trips,
       count(*) FILTER (isodow(pickup_datetime) = 4) AS thu_trips,
       count(*) FILTER (isodow(pickup_datetime) = 5) AS fri_trips,
       count(*) FILTER (isodow(pickup_datetime) = 6) AS sat_trips,
       count(pickup_datetime) AS total_trips
FROM grid
LEFT JOIN trip_history
    ON pickup_borough IS NOT DISTINCT FROM borough AND hour(pickup_datetime) = clock
GROUP BY 1, 2
