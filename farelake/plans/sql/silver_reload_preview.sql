WITH old AS (SELECT * FROM trip_history SEMI JOIN {raw_rows} USING (year, month)),
trips AS (
    SELECT year, month, taxi_type, count(old.fare_amount) AS copies,
           count(new.fare_amount) > 0 AS stays,
           bool_or(old.fare_amount IS DISTINCT FROM new.fare_amount
                   OR old.tip_amount IS DISTINCT FROM new.tip_amount
                   OR old.total_amount IS DISTINCT FROM new.total_amount
                   OR old.trip_distance IS DISTINCT FROM new.trip_distance
                   OR old.passenger_count IS DISTINCT FROM new.passenger_count
                   OR old.payment_type IS DISTINCT FROM new.payment_type
                   OR old.trip_duration_mins IS DISTINCT FROM new.trip_duration_mins
                   OR old.tip_pct IS DISTINCT FROM new.tip_pct
                   OR old.pickup_hour IS DISTINCT FROM new.pickup_hour
                   OR old.pickup_day_of_week IS DISTINCT FROM new.pickup_day_of_week
                   OR old.is_weekend IS DISTINCT FROM new.is_weekend
                   OR old.is_rush_hour IS DISTINCT FROM new.is_rush_hour
                   OR old.pickup_borough IS DISTINCT FROM new.pickup_borough
                   OR old.pickup_zone IS DISTINCT FROM new.pickup_zone
                   OR old.dropoff_borough IS DISTINCT FROM new.dropoff_borough
                   OR old.dropoff_zone IS DISTINCT FROM new.dropoff_zone) AS differs,
           coalesce(max(new.fare_amount), 0) - coalesce(sum(old.fare_amount), 0) AS gain
    FROM old
    FULL JOIN {clean_trips} new
        USING (year, month, taxi_type, pickup_datetime, dropoff_datetime, pulocationid, dolocationid)
    GROUP BY year, month, taxi_type, pickup_datetime, dropoff_datetime, pulocationid, dolocationid
)
SELECT year, month, taxi_type,
       count(*) FILTER (copies = 0) AS added_trips,
       count(*) FILTER (NOT stays) AS removed_trips,
       count(*) FILTER (copies > 0 AND stays AND differs) AS changed_trips,
       count(*) FILTER (copies > 0 AND stays AND NOT differs) AS unchanged_trips,
       sum(greatest(copies - 1, 0))::BIGINT AS dropped_copies,
       sum(round(gain * 100)) / 100 AS fare_change
FROM trips GROUP BY ALL
