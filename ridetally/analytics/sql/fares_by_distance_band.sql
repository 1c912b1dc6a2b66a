WITH banded AS (
    SELECT *, CASE WHEN trip_miles IS NULL OR NOT isfinite(trip_miles) OR trip_miles <= 0
                       THEN 'unknown'
                   WHEN trip_miles < 1 THEN '0-1' WHEN trip_miles < 2 THEN '1-2'
                   WHEN trip_miles < 5 THEN '2-5' WHEN trip_miles < 10 THEN '5-10'
                   WHEN trip_miles < 20 THEN '10-20' ELSE '20+' END AS band
    FROM labelled
    WHERE isfinite(base_passenger_fare)
)
SELECT pickup_borough, band, count(*) AS trip_count, avg(base_passenger_fare) AS avg_fare,
       stddev_samp(base_passenger_fare) AS fare_stddev,
       sum(base_passenger_fare) / sum(trip_miles) FILTER (band <> 'unknown') AS fare_per_mile
FROM banded
GROUP BY pickup_borough, band
