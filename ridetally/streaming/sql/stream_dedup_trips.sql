SELECT hvfhs_license_num, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       base_passenger_fare
FROM (SELECT DISTINCT * EXCLUDE (source_month) FROM trips)
