SELECT source_month, pickup_datetime, pulocationid, dolocationid, base_passenger_fare,
       pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
FROM labelled
