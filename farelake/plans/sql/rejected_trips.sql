SELECT taxi_type, year, month, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       concat_ws(',', if(bad_field, 'missing_field', NULL), if(bad_fare, 'fare', NULL),
                 if(bad_distance, 'distance', NULL), if(bad_location, 'location', NULL),
                 if(bad_passengers, 'passengers', NULL), if(bad_period, 'period', NULL),
                 if(bad_duration, 'duration', NULL)) AS broken_rules
FROM {judged_rows} WHERE is_bad
