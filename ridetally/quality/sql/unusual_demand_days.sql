WITH daily AS (
    SELECT pickup_borough, pickup_datetime::DATE AS pickup_date, count(*) AS trips
    FROM labelled
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
), assessed AS (
    SELECT latest.pickup_borough, latest.pickup_date + 7 AS pickup_date, avg(past.trips) AS expected
    FROM daily latest
    JOIN daily past ON past.pickup_borough IS NOT DISTINCT FROM latest.pickup_borough
                   AND latest.pickup_date - past.pickup_date IN (0, 7, 14, 21)
    WHERE latest.pickup_date + 7 <= (SELECT max(pickup_date) FROM daily)
    GROUP BY latest.pickup_borough, latest.pickup_date
    HAVING count(*) = 4
)
SELECT assessed.pickup_borough, assessed.pickup_date, coalesce(trips, 0) AS trip_count, expected,
       if(trip_count > expected, 'spike', 'drop') AS kind
FROM assessed
LEFT JOIN daily ON daily.pickup_borough IS NOT DISTINCT FROM assessed.pickup_borough
               AND daily.pickup_date = assessed.pickup_date
WHERE trip_count >= 2 * expected OR trip_count <= expected / 2
