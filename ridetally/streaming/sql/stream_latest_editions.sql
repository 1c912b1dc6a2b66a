SELECT source_month, pulocationid, edition, count(*) AS trip_count,
       sum(base_passenger_fare) AS fare_sum
FROM (SELECT * FROM trip_updates QUALIFY edition = max(edition) OVER (PARTITION BY source_month))
WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
  AND base_passenger_fare > 0 AND NOT isnan(base_passenger_fare)
GROUP BY ALL
