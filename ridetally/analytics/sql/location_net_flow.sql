WITH ends AS (
    SELECT pulocationid AS locationid, pickup_datetime AS moment, true AS is_pickup FROM valid
    UNION ALL
    SELECT dolocationid, dropoff_datetime, false FROM valid
)
SELECT locationid, hour(moment)::INTEGER AS hour_of_day, count(*) FILTER (is_pickup) AS pickups,
       count(*) FILTER (NOT is_pickup) AS dropoffs, dropoffs - pickups AS net_flow
FROM ends
WHERE moment IS NOT NULL
GROUP BY locationid, hour_of_day
