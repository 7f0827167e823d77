WITH raw AS (SELECT year, month, taxi_type, count(*) AS raw_rows FROM {raw_rows} GROUP BY ALL),
kept AS (
    SELECT year, month, taxi_type, count(*) AS n,
           sum(round(fare_amount * 100)) / 100 AS fares, sum(round(tip_amount * 100)) / 100 AS tips
    FROM {clean_trips} GROUP BY ALL
)
SELECT year, month, taxi_type, raw_rows, coalesce(n, 0) AS silver_rows,
       raw_rows - coalesce(n, 0) AS dropped_rows,
       coalesce(fares, 0) AS total_fare, coalesce(tips, 0) AS total_tips
FROM raw LEFT JOIN kept USING (year, month, taxi_type)
