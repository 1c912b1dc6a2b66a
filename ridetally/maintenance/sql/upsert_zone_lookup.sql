WITH deciding AS (
    SELECT * FROM zone_changes
    WHERE locationid IS NOT NULL AND effective_at IS NOT NULL
      AND (retired OR (borough IS NOT NULL AND zone_name IS NOT NULL))
    WINDOW latest_first AS (PARTITION BY locationid ORDER BY effective_at DESC, change_id DESC)
    QUALIFY row_number() OVER latest_first = 1
)
SELECT locationid, borough, zone_name, change_id FROM deciding WHERE retired IS NOT TRUE
UNION ALL
SELECT locationid, borough, zone_name, NULL FROM labels ANTI JOIN deciding USING (locationid)
