SELECT year, month, vendorid, count(*) AS row_count,
       count(*) FILTER (bad_fare) AS bad_fare, count(*) FILTER (bad_distance) AS bad_distance,
       count(*) FILTER (bad_location) AS bad_location,
       count(*) FILTER (bad_passengers) AS bad_passengers,
       count(*) FILTER (bad_period) AS bad_period, count(*) FILTER (bad_duration) AS bad_duration,
       count(*) FILTER (is_bad) AS bad_rows
FROM {judged_rows} WHERE taxi_type = 'yellow' GROUP BY ALL
