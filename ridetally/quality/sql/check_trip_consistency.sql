WITH checks AS (
    SELECT source_month, 'dropoff_not_after_pickup' AS rule,
           dropoff_datetime <= pickup_datetime AS failed
    FROM trips
    UNION ALL
    SELECT source_month, 'pickup_before_request', pickup_datetime < request_datetime FROM trips
    UNION ALL
    SELECT source_month, 'time_mismatch',
           abs(trip_time::HUGEINT * 1000000
               - (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime))) > 60000000
    FROM trips
    UNION ALL
    SELECT source_month, 'no_distance', if(isnan(trip_miles), NULL, trip_miles <= 0) FROM trips
    UNION ALL
    SELECT source_month, 'too_fast', if(isnan(trip_miles), NULL, trip_miles * 36 > trip_time)
    FROM trips
)
SELECT source_month, rule, count(failed) AS checked_count, count(*) FILTER (failed) AS failed_count
FROM checks
GROUP BY source_month, rule
