WITH segments AS (
    SELECT *, round(avg_tip_pct * 100) AS rate, round(total_tips * 100) AS cents
    FROM {mart_payment_trends}
    WHERE (year, month) = ('2026', '01') AND payment_type IN (1, 2)
)
SELECT payment_label, pickup_borough, taxi_type,
       if(is_rush_hour, 'Rush Hour', 'Off-Peak') AS time_segment,
       trip_count AS total_trips, avg_tip_pct,
       round(1000 * rate * count(rate) OVER peers / nullif(sum(rate) OVER peers, 0)) / 10
           AS tip_index,
       total_tips,
       round(10000 * cents / nullif(sum(cents) OVER feed, 0)) / 100 AS pct_of_total_tips
FROM segments
WINDOW peers AS (PARTITION BY taxi_type, pickup_borough), feed AS (PARTITION BY taxi_type)
ORDER BY avg_tip_pct DESC NULLS LAST
