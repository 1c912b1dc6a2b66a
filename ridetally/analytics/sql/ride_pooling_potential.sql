WITH once AS (
    SELECT DISTINCT * EXCLUDE (source_month) FROM valid WHERE pickup_datetime IS NOT NULL
), pauses AS (
    SELECT pulocationid, dolocationid, pickup_datetime,
           pickup_datetime > lag(pickup_datetime) OVER route + INTERVAL 5 MINUTE AS after_pause
    FROM once
    WINDOW route AS (PARTITION BY pulocationid, dolocationid ORDER BY pickup_datetime)
), chained AS (
    SELECT pulocationid, dolocationid,
           count(CASE WHEN after_pause THEN 1 END)
               OVER (PARTITION BY pulocationid, dolocationid ORDER BY pickup_datetime) AS chain
    FROM pauses
), chains AS (
    SELECT pulocationid, dolocationid, chain, count(*) AS size FROM chained GROUP BY ALL
)
SELECT pulocationid, dolocationid, sum(size)::BIGINT AS trip_count,
       sum(CASE WHEN size > 1 THEN size ELSE 0 END)::BIGINT AS poolable_count,
       sum(size // 2)::BIGINT AS pair_count
FROM chains
GROUP BY ALL
