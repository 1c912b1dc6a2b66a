SELECT pulocationid, dolocationid, count(*) AS trip_estimate,
       (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM valid
GROUP BY pulocationid, dolocationid
QUALIFY trip_estimate * 1000 >= total_trips
