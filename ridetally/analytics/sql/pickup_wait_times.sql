WITH waits AS (
    SELECT pickup_borough,
           coalesce(trim(wav_request_flag, ' ') IN ('Y', 'y'), false) AS wav_requested,
           (epoch_us(pickup_datetime) - epoch_us(request_datetime)) / 1e6 AS wait
    FROM labelled
)
SELECT pickup_borough, wav_requested, count(*) AS trip_count, avg(wait) AS avg_wait,
       list_sort(list(wait))[(9 * count(*) + 9) // 10] AS p90_wait,
       count(*) FILTER (wait <= 600) / count(*) AS within_10_minutes
FROM waits
WHERE wait >= 0
GROUP BY pickup_borough, wav_requested
