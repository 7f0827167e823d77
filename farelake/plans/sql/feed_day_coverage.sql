WITH files AS (
    SELECT DISTINCT taxi_type, year, month, TRY_CAST(year || '-' || month || '-01' AS DATE) AS start
    FROM {all_feed_trips}
),
days AS (
    SELECT taxi_type, year, month, pickup_datetime::DATE AS day, count(*) AS pickups
    FROM {all_feed_trips}
    WHERE strftime(pickup_datetime, '%Y-%m') = year || '-' || month
    GROUP BY ALL
),
busy AS (
    SELECT taxi_type, year, month, start, quantile_cont(pickups, 0.9) AS busy
    FROM files LEFT JOIN days USING (taxi_type, year, month) GROUP BY ALL
),
calendar AS (
    SELECT *, unnest(range(start, start + INTERVAL 1 MONTH, INTERVAL 1 DAY))::DATE AS day
    FROM (
        SELECT *, greatest(busy, least(lag(busy) OVER months, lead(busy) OVER months)) AS usual_rows
        FROM busy WINDOW months AS (PARTITION BY taxi_type ORDER BY year, month)
    )
)
SELECT taxi_type, year, month, day, coalesce(pickups, 0) AS row_count, usual_rows,
       if(pickups IS NULL, 'missing', 'thin') AS finding
FROM calendar LEFT JOIN days USING (taxi_type, year, month, day)
WHERE pickups IS NULL OR pickups < round(usual_rows / 4, 6)
