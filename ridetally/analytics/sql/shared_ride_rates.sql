WITH flagged AS (
    SELECT *, coalesce(trim(shared_request_flag, ' ') IN ('Y', 'y'), false) AS requested,
           coalesce(trim(shared_match_flag, ' ') IN ('Y', 'y'), false) AS was_matched
    FROM valid
)
SELECT source_month, hvfhs_license_num, count(*) AS trip_count,
       count(*) FILTER (requested) AS requested_count,
       count(*) FILTER (requested AND was_matched) AS matched_count,
       count(*) FILTER (NOT requested AND was_matched) AS unrequested_count,
       matched_count / nullif(requested_count, 0) AS match_rate
FROM flagged
GROUP BY source_month, hvfhs_license_num
