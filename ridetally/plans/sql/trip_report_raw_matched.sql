WITH matched AS (SELECT * FROM raw_labelled WHERE pickup_borough NOT IN (SELECT token FROM tokens))
SELECT 'summary' AS result, pickup_borough, NULL AS pickup_zone, count(*) AS trip_count,
       round_even(avg(base_passenger_fare) * 100, 0) / 100 AS avg_fare, NULL AS rank
FROM matched
GROUP BY pickup_borough
UNION ALL
SELECT 'top_zones', pickup_borough, pickup_zone, count(*), NULL,
       rank() OVER (PARTITION BY pickup_borough ORDER BY count(*) DESC) AS rank
FROM matched
WHERE pickup_zone NOT IN (SELECT token FROM tokens)
GROUP BY pickup_borough, pickup_zone
QUALIFY rank <= 3
