SELECT source_month, pickup_borough, hvfhs_license_num, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER market AS trip_share,
       sum(base_passenger_fare) / sum(sum(base_passenger_fare)) OVER market AS fare_share,
       count(DISTINCT translate(nullif(trim(dispatching_base_num, ' '), ''),
                                'abcdefghijklmnopqrstuvwxyz',
                                'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS base_count
FROM labelled
WHERE isfinite(base_passenger_fare)
GROUP BY source_month, pickup_borough, hvfhs_license_num
WINDOW market AS (PARTITION BY source_month, pickup_borough)
