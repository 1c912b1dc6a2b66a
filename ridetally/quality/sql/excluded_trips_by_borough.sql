SELECT borough AS pickup_borough,
       CASE WHEN base_passenger_fare IS NULL OR isnan(base_passenger_fare) THEN 'missing_fare'
            WHEN pulocationid IS NULL THEN 'missing_pickup'
            WHEN dolocationid IS NULL THEN 'missing_dropoff'
            WHEN base_passenger_fare = 0 THEN 'zero_fare'
            WHEN base_passenger_fare < 0 THEN 'negative_fare' END AS outcome,
       count(*) AS row_count,
       sum(if(base_passenger_fare > 0 AND isfinite(base_passenger_fare), base_passenger_fare, 0))
           AS lost_fares,
       count(*) / sum(count(*)) OVER (PARTITION BY borough) AS share
FROM trips LEFT JOIN labels ON locationid = pulocationid
GROUP BY borough, outcome
QUALIFY outcome IS NOT NULL
