WITH merged AS (
    SELECT * FROM trip_updates QUALIFY edition = max(edition) OVER (PARTITION BY source_month)
    UNION ALL BY NAME
    SELECT * FROM trips WHERE source_month NOT IN (SELECT source_month FROM trip_updates)
), counted AS (
    SELECT borough, zone_name, base_passenger_fare
    FROM merged LEFT JOIN labels ON locationid = pulocationid
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND base_passenger_fare > 0 AND NOT isnan(base_passenger_fare)
)
SELECT 'summary' AS result, borough AS pickup_borough, NULL AS pickup_zone, count(*) AS trip_count,
       round(avg(base_passenger_fare), 2) AS avg_fare, NULL AS rank
FROM counted
GROUP BY borough
UNION ALL
SELECT 'top_zones', borough, zone_name, count(*), NULL,
       rank() OVER (PARTITION BY borough ORDER BY count(*) DESC) AS rank
FROM counted
GROUP BY borough, zone_name
QUALIFY rank <= 3
