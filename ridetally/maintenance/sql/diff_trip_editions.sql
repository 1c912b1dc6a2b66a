WITH reissued AS (
    SELECT source_month, max(edition) AS edition
    FROM trip_updates
    WHERE source_month IN (SELECT source_month FROM trips)
    GROUP BY source_month
), old_rows AS (
    SELECT * FROM trips SEMI JOIN reissued USING (source_month)
), new_rows AS (
    SELECT * EXCLUDE (edition) FROM trip_updates SEMI JOIN reissued USING (source_month, edition)
), fates AS (
    SELECT *, 'unchanged' AS fate FROM (FROM old_rows INTERSECT ALL FROM new_rows)
    UNION ALL
    SELECT *, 'removed' FROM (FROM old_rows EXCEPT ALL FROM new_rows)
    UNION ALL
    SELECT *, 'added' FROM (FROM new_rows EXCEPT ALL FROM old_rows)
)
SELECT source_month, pulocationid, edition,
       count(*) FILTER (fate = 'unchanged') AS unchanged_count,
       count(*) FILTER (fate = 'removed') AS removed_count,
       count(*) FILTER (fate = 'added') AS added_count
FROM fates JOIN reissued USING (source_month)
GROUP BY ALL
