WITH routes AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
           list_sort(list(base_passenger_fare))[(count(*) + 1) // 2] AS median_fare
    FROM priced
    GROUP BY pulocationid, dolocationid
)
SELECT source_month, pickup_datetime, pulocationid, dolocationid, base_passenger_fare,
       route_trips, median_fare, if(base_passenger_fare > median_fare, 'high', 'low') AS direction
FROM priced JOIN routes USING (pulocationid, dolocationid)
WHERE base_passenger_fare > 2 * median_fare OR base_passenger_fare < median_fare / 2
