WITH periods AS (
    SELECT locationid, if(retired, NULL, borough) AS borough,
           if(retired, NULL, zone_name) AS zone_name, change_id, effective_at AS valid_from
    FROM zone_changes
    WHERE locationid IS NOT NULL AND effective_at IS NOT NULL
      AND (retired OR (borough IS NOT NULL AND zone_name IS NOT NULL))
    QUALIFY change_id = max(change_id) OVER (PARTITION BY locationid, effective_at)
    UNION ALL
    SELECT locationid, borough, zone_name, NULL, NULL FROM labels
)
SELECT *,
       lead(valid_from) OVER (PARTITION BY locationid ORDER BY valid_from NULLS FIRST) AS valid_to
FROM periods
