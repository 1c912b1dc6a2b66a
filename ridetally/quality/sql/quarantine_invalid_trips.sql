SELECT source_month,
       CASE WHEN base_passenger_fare IS NULL OR isnan(base_passenger_fare) THEN 'missing_fare'
            WHEN pulocationid IS NULL THEN 'missing_pickup'
            WHEN dolocationid IS NULL THEN 'missing_dropoff'
            WHEN base_passenger_fare = 0 THEN 'zero_fare'
            WHEN base_passenger_fare < 0 THEN 'negative_fare'
            ELSE 'valid' END AS outcome,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS share
FROM trips
GROUP BY source_month, outcome
