WITH flows AS (
    SELECT pickup_borough, dropoff_borough, count(*) AS trip_count,
           avg(base_passenger_fare) AS avg_fare,
           count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS share
    FROM labelled
    GROUP BY pickup_borough, dropoff_borough
)
SELECT flows.*, coalesce(back.trip_count, 0) AS return_count
FROM flows
LEFT JOIN flows back ON back.pickup_borough IS NOT DISTINCT FROM flows.dropoff_borough
                    AND back.dropoff_borough IS NOT DISTINCT FROM flows.pickup_borough
