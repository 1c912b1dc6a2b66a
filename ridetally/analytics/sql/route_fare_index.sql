WITH base AS (
    SELECT pulocationid, dolocationid, avg(base_passenger_fare) AS base_fare
    FROM priced
    WHERE source_month[:4] = (SELECT min(source_month)[:4] FROM priced)
    GROUP BY ALL
)
SELECT source_month, count(*) AS trip_count, count(base_fare) AS matched_count,
       100 * sum(base_passenger_fare) FILTER (base_fare IS NOT NULL) / sum(base_fare) AS fare_index
FROM priced LEFT JOIN base USING (pulocationid, dolocationid)
GROUP BY source_month
