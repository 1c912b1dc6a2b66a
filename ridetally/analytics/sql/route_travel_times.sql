SELECT pulocationid, dolocationid,
       CASE WHEN hour(pickup_datetime) < 6 THEN 'night'
            WHEN hour(pickup_datetime) < 12 THEN 'morning'
            WHEN hour(pickup_datetime) < 18 THEN 'afternoon' ELSE 'evening' END AS day_part,
       count(*) AS trip_count,
       list_sort(list(trip_time))[(count(*) + 1) // 2] AS median_seconds,
       list_sort(list(trip_time))[(9 * count(*) + 9) // 10] AS p90_seconds,
       3600 * sum(trip_miles) / sum(trip_time) AS mph
FROM valid
WHERE pickup_datetime IS NOT NULL AND trip_time > 0 AND trip_miles > 0 AND isfinite(trip_miles)
GROUP BY pulocationid, dolocationid, day_part
