SELECT year, month, count(*) AS cell_count, sum(trip_count)::BIGINT AS total_trips,
       avg(avg_fare) AS city_avg_fare, stddev_pop(avg_fare) AS city_stddev_fare,
       sum(total_fare_revenue) / sum(trip_count) AS trip_avg_fare
FROM {mart_fare_analysis} GROUP BY ALL
