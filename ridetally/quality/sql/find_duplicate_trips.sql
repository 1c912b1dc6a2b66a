SELECT pickup_datetime, pulocationid, dolocationid, base_passenger_fare,
       copies, file_count, first_month, last_month
FROM (
    SELECT * EXCLUDE (source_month), count(*) AS copies, count(DISTINCT source_month) AS file_count,
           min(source_month) AS first_month, max(source_month) AS last_month
    FROM trips
    GROUP BY ALL
)
WHERE copies > 1
