SELECT 'summary' AS result, pickup_borough, NULL AS pickup_zone, count(*) AS trip_count,
       round(avg(base_passenger_fare), 2) AS avg_fare, NULL AS rank
FROM labelled
GROUP BY pickup_borough
UNION ALL
SELECT 'top_zones', pickup_borough, pickup_zone, count(*), NULL,
       rank() OVER (PARTITION BY pickup_borough ORDER BY count(*) DESC) AS rank
FROM labelled
GROUP BY pickup_borough, pickup_zone
QUALIFY rank <= 3
