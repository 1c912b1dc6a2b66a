WITH distinct_trips AS (
    SELECT * EXCLUDE (source_month), count(*) AS copies FROM labelled GROUP BY ALL
)
SELECT pickup_borough, sum(copies)::BIGINT AS trip_count,
       sum(copies * base_passenger_fare) AS fare_sum,
       trip_count - count(*) AS extra_trips,
       sum(if(copies > 1, (copies - 1) * base_passenger_fare, 0)) AS extra_fares,
       extra_trips / trip_count AS extra_share
FROM distinct_trips
GROUP BY pickup_borough
