WITH merged AS (
    SELECT *, if(source_month IN (SELECT source_month FROM trips), 'replaced', 'added') AS action
    FROM trip_updates
    QUALIFY edition = max(edition) OVER (PARTITION BY source_month)
    UNION ALL BY NAME
    SELECT *, 1 AS edition, 'kept' AS action
    FROM trips
    WHERE source_month NOT IN (SELECT source_month FROM trip_updates)
), fares AS (
    SELECT *, CASE WHEN pulocationid IS NOT NULL AND dolocationid IS NOT NULL
                        AND base_passenger_fare > 0 AND NOT isnan(base_passenger_fare)
                   THEN base_passenger_fare END AS valid_fare
    FROM merged
)
SELECT source_month, edition, action, count(*) AS row_count, count(valid_fare) AS valid_count,
       sum(valid_fare) AS fare_sum
FROM fares
GROUP BY ALL
