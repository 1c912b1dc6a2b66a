SELECT pickup_borough, count(*) AS trip_count, round(avg(base_passenger_fare), 2) AS avg_fare
FROM labelled
GROUP BY pickup_borough
