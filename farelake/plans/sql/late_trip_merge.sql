WITH late AS (
    SELECT taxi_type, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
           pickup_period, fare_amount AS late_fare
    FROM {judged_rows}
    WHERE pickup_period < file_period
      AND NOT (bad_fare OR bad_distance OR bad_location OR bad_passengers OR bad_duration)
    QUALIFY row_number() OVER (
        PARTITION BY taxi_type, pickup_datetime, dropoff_datetime, pulocationid, dolocationid
        ORDER BY file_period DESC, fare_amount
    ) = 1
)
SELECT coalesce(old.year, left(pickup_period, 4)) AS year,
       coalesce(old.month, right(pickup_period, 2)) AS month,
       taxi_type, count(*) AS row_count,
       count(*) FILTER (old.year IS NULL) AS inserted_rows,
       count(late_fare) FILTER (old.year IS NOT NULL) AS updated_rows,
       sum(round(coalesce(late_fare, fare_amount) * 100)) / 100 AS total_fare
FROM trip_history old
FULL JOIN late USING (taxi_type, pickup_datetime, dropoff_datetime, pulocationid, dolocationid)
GROUP BY 1, 2, 3
