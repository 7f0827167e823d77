WITH reloaded AS MATERIALIZED {reloaded_history}
SELECT *, year = '2026' AND month = '02' AS refreshed
FROM (WITH trip_history AS (SELECT * FROM reloaded) SELECT * FROM {gold_full_refresh})
