WITH shares AS (
    SELECT taxi_type, year, month, bin, count(*) AS trip_count,
           (count(*) FILTER (least(floor(fare_amount / 5), 20) = bin) + 1) / (count(*) + 21) AS p
    FROM (SELECT *, unnest(range(21)) AS bin FROM {paid_trips})
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(trip_count) OVER months AS previous_trips, lag(p) OVER months AS q
    FROM shares
    WINDOW months AS (PARTITION BY taxi_type, bin ORDER BY year, month)
)
SELECT taxi_type, year, month, trip_count, previous_trips,
       sum((p - q) * ln(p / q)) AS stability_index
FROM compared GROUP BY ALL
