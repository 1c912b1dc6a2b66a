WITH monthly AS (
    SELECT source_month, pickup_borough, (source_month || '-01')::DATE AS first_day,
           count(*) AS trip_count, avg(base_passenger_fare) AS avg_fare
    FROM labelled
    GROUP BY ALL
)
SELECT m.source_month, m.pickup_borough, m.trip_count, m.avg_fare,
       m.trip_count / last_month.trip_count AS month_ratio,
       m.trip_count / last_year.trip_count AS year_ratio,
       (sum(m.trip_count) OVER (PARTITION BY m.pickup_borough ORDER BY m.first_day))::BIGINT
           AS running_count
FROM monthly m
LEFT JOIN monthly last_month ON last_month.pickup_borough IS NOT DISTINCT FROM m.pickup_borough
                            AND last_month.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN monthly last_year ON last_year.pickup_borough IS NOT DISTINCT FROM m.pickup_borough
                           AND last_year.first_day = m.first_day - INTERVAL 1 YEAR
