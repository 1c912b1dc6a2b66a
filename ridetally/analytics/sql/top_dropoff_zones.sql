SELECT dropoff_borough, dropoff_zone, count(*) AS trip_count, avg(base_passenger_fare) AS avg_fare,
       rank() OVER (PARTITION BY dropoff_borough ORDER BY count(*) DESC) AS rank
FROM labelled
GROUP BY dropoff_borough, dropoff_zone
QUALIFY rank <= 3
