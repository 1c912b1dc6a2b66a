WITH cells AS (
    SELECT source_month, column_name, cell,
           CASE WHEN NOT regexp_matches(column_name, '_(num|datetime|flag)$')
                THEN cell::DOUBLE END AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM trips)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_month))))
)
SELECT source_month, column_name, count(*) AS row_count,
       count(*) FILTER (cell IS NULL) AS null_count,
       count(*) FILTER (isnan(number)) AS nan_count,
       count(DISTINCT CASE WHEN isnan(number) THEN NULL WHEN number = 0 THEN '0' ELSE cell END)
           AS distinct_count,
       min(number) FILTER (NOT isnan(number)) AS min_value,
       max(number) FILTER (NOT isnan(number)) AS max_value
FROM cells
GROUP BY source_month, column_name
