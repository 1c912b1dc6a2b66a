WITH months AS (
    SELECT strftime(first_day, '%Y-%m') AS source_month
    FROM generate_series(DATE '2020-01-01', DATE '2022-12-01', INTERVAL 1 MONTH) AS days(first_day)
), expected AS (
    SELECT 'fhvhv_tripdata_' || source_month || '.parquet' AS file_name, source_month,
           'trip-data/' AS folder
    FROM months
    UNION ALL
    SELECT 'taxi_zone_lookup.csv', NULL, 'misc/'
)
SELECT file_name, source_month, 'https://files.trips.example/' || folder || file_name AS url,
       CASE WHEN landed.size_bytes > 0
                 AND (offered.size_bytes IS NULL OR offered.size_bytes = landed.size_bytes)
                 THEN 'landed'
            WHEN offered.file_name IS NULL THEN 'unpublished'
            WHEN landed.file_name IS NULL THEN 'missing'
            ELSE 'damaged' END AS state,
       if(state IN ('missing', 'damaged'), offered.size_bytes, 0) AS bytes_to_fetch
FROM expected
LEFT JOIN published_files offered USING (file_name)
LEFT JOIN landed_files landed USING (file_name)
