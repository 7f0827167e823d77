WITH trips AS (
    SELECT pulocationid, count(*) OVER (
        PARTITION BY pulocationid, dolocationid ORDER BY pickup_datetime
        RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
    ) - 1 AS partners
    FROM trip_history
)
SELECT pulocationid, count(*) AS trip_count, (sum(partners) // 2)::BIGINT AS pair_count,
       count(*) FILTER (partners > 0) AS poolable_count,
       100 * poolable_count / count(*) AS poolable_pct
FROM trips GROUP BY 1
