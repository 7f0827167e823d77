WITH routes AS (
    SELECT taxi_type, year, month, pulocationid, dolocationid,
           count(*) AS trips, sum(round(fare_amount * 100)) AS cents
    FROM {paid_trips} GROUP BY ALL
),
months AS (
    SELECT taxi_type, year, month, sum(trips)::BIGINT AS trip_count, sum(cents) / 100 AS revenue,
           lag(year) OVER earlier AS previous_year, lag(month) OVER earlier AS previous_month,
           lag(sum(trips)::BIGINT) OVER earlier AS previous_trips,
           lag(sum(cents) / 100) OVER earlier AS previous_revenue
    FROM routes GROUP BY 1, 2, 3
    WINDOW earlier AS (PARTITION BY taxi_type ORDER BY year, month)
),
matched AS (
    SELECT months.taxi_type, months.year, months.month, sum(new.trips)::BIGINT AS trips,
           sum(new.trips * (new.cents / new.trips - old.cents / old.trips)) / 100 AS effect
    FROM months
    JOIN routes new USING (taxi_type, year, month)
    JOIN routes old
      ON (old.taxi_type, old.year, old.month, old.pulocationid, old.dolocationid)
       = (new.taxi_type, previous_year, previous_month, new.pulocationid, new.dolocationid)
    GROUP BY ALL
)
SELECT taxi_type, year, month, trip_count, previous_trips, coalesce(trips, 0) AS matched_trips,
       revenue, previous_revenue,
       (trip_count - previous_trips) * previous_revenue / previous_trips AS volume_effect,
       coalesce(effect, 0) AS price_effect,
       revenue - previous_revenue - volume_effect - price_effect AS mix_effect
FROM months LEFT JOIN matched USING (taxi_type, year, month)
WHERE previous_trips IS NOT NULL
