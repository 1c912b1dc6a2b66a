WITH usable AS (
    SELECT * FROM zone_changes WHERE retired OR (borough IS NOT NULL AND zone_name IS NOT NULL)
), numbered AS (
    SELECT *, row_number() OVER () AS trip_no FROM labelled
), corrected AS (
    SELECT numbered.*,
           CASE WHEN p.change_id IS NULL THEN pickup_borough
                WHEN p.retired IS NOT TRUE THEN p.borough END AS from_borough,
           CASE WHEN p.change_id IS NULL THEN pickup_zone
                WHEN p.retired IS NOT TRUE THEN p.zone_name END AS from_zone,
           CASE WHEN d.change_id IS NULL THEN dropoff_borough
                WHEN d.retired IS NOT TRUE THEN d.borough END AS to_borough,
           CASE WHEN d.change_id IS NULL THEN dropoff_zone
                WHEN d.retired IS NOT TRUE THEN d.zone_name END AS to_zone
    FROM numbered
    LEFT JOIN usable p ON p.locationid = pulocationid AND p.effective_at <= pickup_datetime
    LEFT JOIN usable d ON d.locationid = dolocationid AND d.effective_at <= dropoff_datetime
    QUALIFY row_number() OVER (
        PARTITION BY trip_no
        ORDER BY p.effective_at DESC, p.change_id DESC, d.effective_at DESC, d.change_id DESC
    ) = 1
)
SELECT source_month, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       base_passenger_fare, from_borough AS pickup_borough, from_zone AS pickup_zone,
       to_borough AS dropoff_borough, to_zone AS dropoff_zone
FROM corrected c
WHERE from_borough IS DISTINCT FROM c.pickup_borough OR from_zone IS DISTINCT FROM c.pickup_zone
   OR to_borough IS DISTINCT FROM c.dropoff_borough OR to_zone IS DISTINCT FROM c.dropoff_zone
