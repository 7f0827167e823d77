WITH totals AS (
    SELECT payment_type,
           if(payment_type BETWEEN 1 AND 6,
              ['credit_card', 'cash', 'no_charge', 'dispute', 'unknown', 'voided_trip'][payment_type],
              'other') AS payment_label,
           pickup_borough, taxi_type, is_rush_hour, year, month, count(*) AS trip_count,
           sum(round(fare_amount * 100)) / 100 AS total_fare,
           sum(round(tip_amount * 100)) / 100 AS total_tips,
           round(avg(round(tip_pct * 100))) / 100 AS avg_tip_pct
    FROM {paid_trips} GROUP BY ALL
)
SELECT *, round(10000 * trip_count / sum(trip_count) OVER borough_month) / 100 AS payment_share_pct
FROM totals
WINDOW borough_month AS (PARTITION BY pickup_borough, year, month)
