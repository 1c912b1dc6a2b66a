SELECT pulocationid, pickup_borough, pickup_zone, count(*) AS trip_count,
       sum(base_passenger_fare) AS fare_sum,
       rank() OVER busiest_first AS rank,
       count(*) / sum(count(*)) OVER borough AS share,
       sum(count(*)) OVER busiest_first / sum(count(*)) OVER borough AS cumulative_share
FROM labelled
GROUP BY pulocationid, pickup_borough, pickup_zone
WINDOW borough AS (PARTITION BY pickup_borough),
       busiest_first AS (PARTITION BY pickup_borough ORDER BY count(*) DESC)
