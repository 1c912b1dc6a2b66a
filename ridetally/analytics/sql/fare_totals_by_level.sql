SELECT CASE grouping(pickup_borough, pickup_zone)
            WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'city' END AS level,
       pickup_borough, pickup_zone, count(*) AS trip_count,
       sum(base_passenger_fare) AS fare_sum, avg(base_passenger_fare) AS avg_fare
FROM labelled
GROUP BY ROLLUP (pickup_borough, pickup_zone)
HAVING count(*) > 0
