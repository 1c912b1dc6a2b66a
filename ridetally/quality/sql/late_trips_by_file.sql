SELECT source_month, strftime(pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_month) AS share,
       min(date_diff('month', date_trunc('month', pickup_datetime), (source_month || '-01')::DATE))
           ::INTEGER AS months_late
FROM trips
GROUP BY source_month, pickup_month
