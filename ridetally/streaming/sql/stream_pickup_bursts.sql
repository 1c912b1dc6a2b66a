WITH spaced AS (
    SELECT *, pickup_datetime <= lag(pickup_datetime) OVER in_order + INTERVAL 10 MINUTES AS follows
    FROM valid
    WHERE pickup_datetime IS NOT NULL
    WINDOW in_order AS (PARTITION BY pulocationid ORDER BY pickup_datetime)
), numbered AS (
    SELECT *, sum(if(follows, 0, 1)) OVER in_order AS burst
    FROM spaced
    WINDOW in_order AS (PARTITION BY pulocationid ORDER BY pickup_datetime)
)
SELECT pulocationid, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
       count(*) AS trip_count, sum(base_passenger_fare) AS fare_sum
FROM numbered
GROUP BY pulocationid, burst
