WITH counted AS (
    SELECT 'default' AS preset, pickup_borough FROM labelled
    UNION ALL
    SELECT 'raw_lookup', pickup_borough FROM raw_labelled
    UNION ALL
    SELECT 'by_location', borough FROM valid JOIN strict_labels ON locationid = pulocationid
    UNION ALL
    SELECT 'raw_matched', pickup_borough FROM raw_labelled
    WHERE pickup_borough NOT IN (SELECT token FROM tokens)
)
SELECT pickup_borough,
       count(*) FILTER (preset = 'default') AS default_count,
       count(*) FILTER (preset = 'raw_lookup') AS raw_lookup_count,
       count(*) FILTER (preset = 'by_location') AS by_location_count,
       count(*) FILTER (preset = 'raw_matched') AS raw_matched_count,
       default_count = raw_lookup_count AND default_count = by_location_count
           AND default_count = raw_matched_count AS agree
FROM counted
GROUP BY pickup_borough
