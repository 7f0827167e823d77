WITH baselines AS (
    SELECT pulocationid, avg(fare_amount) AS baseline_fare, stddev_pop(fare_amount) AS deviation
    FROM trip_history WHERE fare_amount > 0
    GROUP BY ALL HAVING count(*) >= 10 AND min(fare_amount) < max(fare_amount)
)
SELECT tpep_pickup_datetime AS pickup_datetime, pulocationid, dolocationid, fare_amount,
       baseline_fare, (fare_amount - baseline_fare) / deviation AS z_score
FROM yellow_tripdata JOIN baselines USING (pulocationid)
WHERE isfinite(fare_amount) AND round(z_score, 2) > 3
