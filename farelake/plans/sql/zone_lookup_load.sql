SELECT locationid AS location_id, borough, zone, service_zone,
       count(*) OVER (PARTITION BY borough, zone) AS ids_with_name
FROM zone_lookup
