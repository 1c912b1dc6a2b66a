WITH usable AS (
    SELECT * FROM zone_changes WHERE retired OR (borough IS NOT NULL AND zone_name IS NOT NULL)
), numbered AS (
    SELECT *, row_number() OVER () AS trip_no FROM valid
), relabelled AS (
    SELECT base_passenger_fare,
           CASE WHEN change_id IS NULL THEN labels.borough
                WHEN retired IS NOT TRUE THEN usable.borough END AS pickup_borough,
           CASE WHEN change_id IS NULL THEN labels.zone_name
                WHEN retired IS NOT TRUE THEN usable.zone_name END AS pickup_zone
    FROM numbered
    LEFT JOIN labels ON labels.locationid = pulocationid
    LEFT JOIN usable ON usable.locationid = pulocationid AND effective_at <= pickup_datetime
    QUALIFY row_number() OVER (PARTITION BY trip_no ORDER BY effective_at DESC, change_id DESC) = 1
)
SELECT pickup_borough, pickup_zone, count(*) AS trip_count, avg(base_passenger_fare) AS avg_fare
FROM relabelled
GROUP BY ALL
