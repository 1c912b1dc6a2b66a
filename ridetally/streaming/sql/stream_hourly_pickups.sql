SELECT pickup_borough, date_trunc('hour', pickup_datetime) AS hour_start,
       count(*) AS trip_count, sum(base_passenger_fare) AS fare_sum
FROM labelled
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
