SELECT strftime(pickup_datetime, '%Y-%m') AS pickup_month, pickup_borough,
       count(*) AS trip_count, sum(base_passenger_fare) AS fare_sum,
       count(DISTINCT source_month) AS file_count,
       count(*) FILTER (source_month > strftime(pickup_datetime, '%Y-%m')) AS late_count
FROM labelled
GROUP BY ALL
