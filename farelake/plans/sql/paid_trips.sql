-- Stored trips with a positive fare and distance. NaN sorts above 0 but is not positive.
SELECT * FROM trip_history
WHERE fare_amount > 0 AND trip_distance > 0 AND NOT isnan(fare_amount + trip_distance)
