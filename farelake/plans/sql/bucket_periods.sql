-- Every listed bucket with every expected period, and the prefix of that period's keys.
SELECT bucket_name, strftime(first_day, '%Y') AS year, strftime(first_day, '%m') AS month,
       strftime(first_day, 'year=%Y/month=%m/') AS key_prefix
FROM (
    SELECT bucket_name,
           unnest(generate_series(DATE '2025-08-01', DATE '2026-05-01', INTERVAL 1 MONTH))
               AS first_day
    FROM (SELECT DISTINCT bucket_name FROM bronze_objects)
)
