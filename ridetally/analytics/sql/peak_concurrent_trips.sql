WITH timed AS (
    SELECT * FROM labelled WHERE dropoff_datetime > pickup_datetime
), steps AS (
    SELECT pickup_borough, pickup_datetime AS moment, 1 AS step FROM timed
    UNION ALL
    SELECT pickup_borough, dropoff_datetime, -1 FROM timed
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY pickup_borough ORDER BY moment) AS under_way FROM steps
)
SELECT pickup_borough, moment::DATE AS pickup_date, count(*) AS trip_count,
       max(under_way)::BIGINT AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM levels
WHERE step = 1
GROUP BY ALL
