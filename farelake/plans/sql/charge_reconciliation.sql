WITH gaps AS (
    SELECT *, round(100 * (total_amount - coalesce(
        list_sum([fare_amount, extra, tip_amount, tolls_amount, congestion_surcharge]), 0))) AS cents
    FROM {raw_rows}
)
SELECT taxi_type, year, month, vendorid, count(*) AS row_count,
       count(*) FILTER (isfinite(cents) IS NOT TRUE) AS unchecked_rows,
       count(*) FILTER (isfinite(cents) AND cents > 0) AS over_rows,
       count(*) FILTER (isfinite(cents) AND cents < 0) AS under_rows,
       coalesce(sum(abs(cents)) FILTER (isfinite(cents)), 0) / 100 AS absolute_gap
FROM gaps GROUP BY ALL
