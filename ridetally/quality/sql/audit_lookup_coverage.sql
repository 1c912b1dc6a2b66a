WITH uses AS (
    SELECT pulocationid AS locationid, source_month, true AS is_pickup FROM valid
    UNION ALL
    SELECT dolocationid, source_month, false FROM valid
), entries AS (
    SELECT locationid, count(*) AS lines,
           count(DISTINCT [borough, zone_name])
               FILTER (borough IS NOT NULL AND zone_name IS NOT NULL) AS namings
    FROM zones
    GROUP BY locationid
)
SELECT locationid,
       CASE WHEN lines IS NULL THEN 'absent' WHEN namings = 0 THEN 'incomplete'
            WHEN namings > 1 THEN 'conflicting' WHEN lines > 1 THEN 'repeated' END AS problem,
       coalesce(lines, 0) AS lookup_rows,
       count(*) FILTER (is_pickup) AS pickups, count(*) FILTER (NOT is_pickup) AS dropoffs,
       min(source_month) AS first_month, max(source_month) AS last_month
FROM uses LEFT JOIN entries USING (locationid)
WHERE problem IS NOT NULL
GROUP BY ALL
