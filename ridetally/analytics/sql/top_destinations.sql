SELECT pickup_borough, pickup_zone, dropoff_borough, dropoff_zone,
       count(*) AS trip_count, avg(base_passenger_fare) AS avg_fare,
       rank() OVER (PARTITION BY pickup_borough, pickup_zone ORDER BY count(*) DESC) AS rank
FROM labelled
GROUP BY pickup_borough, pickup_zone, dropoff_borough, dropoff_zone
QUALIFY rank <= 3
