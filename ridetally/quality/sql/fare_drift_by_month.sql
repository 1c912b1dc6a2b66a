WITH pairs AS (
    SELECT source_month, lag(source_month) OVER months AS previous_month,
           count(*) AS trip_count, lag(count(*)) OVER months AS previous_count
    FROM priced
    GROUP BY source_month
    WINDOW months AS (ORDER BY source_month)
), sides AS (
    SELECT *, unnest([source_month, previous_month]) AS side
    FROM pairs
    WHERE previous_month IS NOT NULL
), gaps AS (
    SELECT sides.*,
           sum((side <> previous_month)::INTEGER) OVER up_to_fare / trip_count
               - sum((side = previous_month)::INTEGER) OVER up_to_fare / previous_count AS gap
    FROM sides JOIN priced ON priced.source_month = side
    WINDOW up_to_fare AS (PARTITION BY sides.source_month ORDER BY base_passenger_fare)
)
SELECT source_month, previous_month, trip_count, previous_count, max(abs(gap)) AS distance
FROM gaps
GROUP BY ALL
