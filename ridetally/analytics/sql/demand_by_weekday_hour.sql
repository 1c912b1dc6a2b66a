SELECT pickup_borough, isodow(pickup_datetime)::INTEGER AS weekday,
       hour(pickup_datetime)::INTEGER AS hour_of_day,
       count(*) AS trip_count, avg(base_passenger_fare) AS avg_fare,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share
FROM labelled
WHERE pickup_datetime IS NOT NULL
GROUP BY pickup_borough, weekday, hour_of_day
