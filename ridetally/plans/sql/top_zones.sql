SELECT pickup_borough, pickup_zone, count(*) AS trip_count,
       rank() OVER (PARTITION BY pickup_borough ORDER BY count(*) DESC) AS rank
FROM labelled
GROUP BY pickup_borough, pickup_zone
QUALIFY rank <= 3
