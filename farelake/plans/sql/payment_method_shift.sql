WITH methods AS (
    SELECT payment_label, pickup_borough, taxi_type, year, month,
           sum(trip_count)::BIGINT AS total_trips,
           round(avg(round(avg_tip_pct * 100))) / 100 AS rate, sum(round(total_fare * 100)) AS cents
    FROM {mart_payment_trends}
    WHERE payment_type IN (1, 2)
    GROUP BY ALL
)
SELECT * EXCLUDE (rate, cents),
       round(10000 * total_trips / sum(total_trips) OVER market) / 100 AS payment_share_pct,
       rate AS avg_tip_pct, round(cents / total_trips) / 100 AS revenue_per_trip,
       cents / 100 AS total_fare,
       CASE WHEN payment_label = 'cash' OR payment_share_pct <= 50 THEN 'Mixed / Cash Heavy'
            WHEN payment_share_pct <= 70 THEN 'Majority Cashless'
            ELSE 'Predominantly Cashless' END AS cashless_maturity
FROM methods
WINDOW market AS (PARTITION BY pickup_borough, taxi_type, year, month)
ORDER BY pickup_borough, payment_label, year, month, taxi_type
