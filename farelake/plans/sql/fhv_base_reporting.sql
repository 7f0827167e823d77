SELECT nullif(translate(trim(dispatching_base_num, ' '), 'abcdefghijklmnopqrstuvwxyz',
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '') AS base_number,
       year, month, count(*) AS row_count, count(DISTINCT pickup_datetime::DATE) AS active_days,
       count(*) FILTER (sr_flag = 1) AS shared_rides,
       100 * (count(*) - count(pulocationid)) / count(*) AS missing_pickup_pct
FROM fhv_tripdata GROUP BY ALL
