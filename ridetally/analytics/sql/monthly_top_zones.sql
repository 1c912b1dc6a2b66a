WITH ranked AS (
    SELECT source_month, pickup_borough, pickup_zone, count(*) AS trip_count,
           rank() OVER (PARTITION BY source_month, pickup_borough ORDER BY count(*) DESC) AS rank
    FROM labelled
    GROUP BY source_month, pickup_borough, pickup_zone
)
SELECT ranked.*, earlier.rank AS previous_rank
FROM ranked
LEFT JOIN ranked earlier
       ON earlier.pickup_borough IS NOT DISTINCT FROM ranked.pickup_borough
      AND earlier.pickup_zone IS NOT DISTINCT FROM ranked.pickup_zone
      AND (earlier.source_month || '-01')::DATE
          = (ranked.source_month || '-01')::DATE - INTERVAL 1 MONTH
WHERE ranked.rank <= 3
