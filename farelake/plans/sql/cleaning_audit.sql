WITH outcomes AS (
    SELECT year, month, taxi_type,
           CASE WHEN copy_number > 1 THEN 'duplicate' WHEN bad_field THEN 'missing_field'
                WHEN bad_fare THEN 'fare' WHEN bad_distance THEN 'distance'
                WHEN bad_location THEN 'location' WHEN bad_passengers THEN 'passengers'
                WHEN bad_period THEN 'period' WHEN bad_duration THEN 'duration'
                ELSE 'kept' END AS outcome,
           count(*) AS row_count
    FROM {judged_rows} GROUP BY ALL
)
SELECT *, 100 * row_count / sum(row_count) OVER (PARTITION BY year, month, taxi_type) AS pct_of_raw
FROM outcomes
