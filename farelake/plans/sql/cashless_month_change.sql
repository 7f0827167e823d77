WITH shares AS (
    SELECT pickup_borough, taxi_type, year, month,
           count(*) FILTER (payment_type = 1) AS card_trips,
           count(*) FILTER (payment_type = 2) AS cash_trips,
           100 * card_trips / count(*) AS card_share_pct
    FROM {paid_trips} WHERE payment_type IN (1, 2) GROUP BY 1, 2, 3, 4
)
SELECT *, card_share_pct - lag(card_share_pct) OVER months AS change_points,
       card_share_pct - first_value(card_share_pct) OVER months AS change_since_first
FROM shares
WINDOW months AS (PARTITION BY pickup_borough, taxi_type ORDER BY year, month)
