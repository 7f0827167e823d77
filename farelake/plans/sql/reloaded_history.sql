-- The silver table after 2026-02 has been loaded anew.
SELECT * FROM trip_history WHERE NOT (year = '2026' AND month = '02')
UNION ALL BY NAME
SELECT * FROM {silver_month_load}
