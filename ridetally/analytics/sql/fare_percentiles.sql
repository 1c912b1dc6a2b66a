SELECT pickup_borough, count(*) AS trip_count, min(base_passenger_fare) AS min_fare,
       quantile_cont(base_passenger_fare, 0.25) AS p25,
       quantile_cont(base_passenger_fare, 0.50) AS p50,
       quantile_cont(base_passenger_fare, 0.75) AS p75,
       quantile_cont(base_passenger_fare, 0.95) AS p95,
       quantile_cont(base_passenger_fare, 0.99) AS p99,
       max(base_passenger_fare) AS max_fare
FROM labelled
WHERE isfinite(base_passenger_fare)
GROUP BY pickup_borough
