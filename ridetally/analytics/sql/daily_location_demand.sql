SELECT pulocationid, pickup_date, count(*) AS trip_count,
       sum(count(*)) OVER trailing_week / 7 AS week_avg_trips,
       sum(sum(base_passenger_fare)) OVER trailing_week / sum(count(*)) OVER trailing_week
           AS week_avg_fare
FROM (SELECT *, pickup_datetime::DATE AS pickup_date FROM priced WHERE pickup_datetime IS NOT NULL)
GROUP BY pulocationid, pickup_date
WINDOW trailing_week AS (
    PARTITION BY pulocationid ORDER BY pickup_date
    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
)
