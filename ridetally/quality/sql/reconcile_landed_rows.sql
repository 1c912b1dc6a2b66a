WITH months AS (
    SELECT source_month FROM trips
    UNION SELECT source_month FROM trip_updates
    UNION SELECT source_month FROM published_counts
), stored AS (
    SELECT source_month, count(*) AS n FROM trips GROUP BY ALL
), reissued AS (
    SELECT source_month, edition, count(*) AS n FROM trip_updates GROUP BY source_month, edition
    QUALIFY edition = max(edition) OVER (PARTITION BY source_month)
), announced AS (
    SELECT source_month, edition,
           CASE WHEN count(row_count) = count(*) THEN sum(row_count)::BIGINT END AS n
    FROM (SELECT DISTINCT * FROM published_counts)
    GROUP BY source_month, edition
), landed AS (
    SELECT source_month,
           coalesce(reissued.edition, CASE WHEN stored.n > 0 THEN 1 END) AS landed_edition,
           coalesce(reissued.n, stored.n) AS landed_rows,
           (SELECT max(edition) FROM announced a WHERE a.source_month = months.source_month)
               AS published_edition,
           coalesce(stored.n, 0) AS stored_rows
    FROM months LEFT JOIN stored USING (source_month) LEFT JOIN reissued USING (source_month)
)
SELECT landed.source_month, landed_edition, landed_rows, published_edition, n AS published_rows,
       stored_rows, landed_rows - stored_rows AS store_gap,
       CASE WHEN landed_rows IS NULL THEN 'missing'
            WHEN n IS NULL THEN 'unverified'
            WHEN landed_rows < n THEN 'short'
            WHEN landed_rows > n THEN 'excess'
            WHEN published_edition > landed_edition THEN 'outdated'
            ELSE 'complete' END AS state
FROM landed
LEFT JOIN announced ON announced.source_month = landed.source_month
                   AND edition = coalesce(landed_edition, published_edition)
