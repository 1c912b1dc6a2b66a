SELECT file_name, size_bytes, row_number() OVER (ORDER BY file_name) AS position,
       CASE WHEN regexp_full_match(file_name, 'fhvhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])\.parquet')
            THEN substr(file_name, 16, 7) END AS source_month,
       count(*) OVER () AS file_count
FROM landed_files
WHERE starts_with(file_name, 'fhvhv_tripdata_') AND ends_with(file_name, '.parquet')
