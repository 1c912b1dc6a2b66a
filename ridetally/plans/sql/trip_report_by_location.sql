WITH matched AS (SELECT * FROM valid JOIN strict_labels ON locationid = pulocationid)
SELECT 'summary' AS result, borough AS pickup_borough, NULL AS pulocationid, NULL AS pickup_zone,
       NULL AS zone_note, count(*) AS trip_count,
       round_even(avg(base_passenger_fare) * 100, 0) / 100 AS avg_fare, NULL AS rank
FROM matched
GROUP BY borough
UNION ALL
SELECT 'top_zones', borough, pulocationid, zone_name, zone_note, count(*), NULL,
       rank() OVER (PARTITION BY borough ORDER BY count(*) DESC) AS rank
FROM matched
GROUP BY borough, pulocationid, zone_name, zone_note
QUALIFY rank <= 3
