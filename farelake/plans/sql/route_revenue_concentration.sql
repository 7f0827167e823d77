WITH routes AS (
    SELECT year, month, pulocationid, dolocationid,
           sum(round(fare_amount * 100))::BIGINT AS revenue_cents
    FROM {paid_trips} GROUP BY ALL
)
SELECT *, (row_number() OVER ranking)::INTEGER AS revenue_rank,
       100 * sum(revenue_cents) OVER ranking / nullif(sum(revenue_cents) OVER whole, 0)
           AS cumulative_pct,
       sum(revenue_cents) OVER ranking - revenue_cents < 0.8 * sum(revenue_cents) OVER whole
           AS in_top_80
FROM routes
WINDOW whole AS (PARTITION BY year, month),
       ranking AS (whole ORDER BY revenue_cents DESC, pulocationid, dolocationid)
