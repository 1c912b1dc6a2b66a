SELECT source_month,
       row_number() OVER (
           PARTITION BY source_month
           ORDER BY pickup_datetime NULLS LAST, pulocationid NULLS LAST, dolocationid NULLS LAST,
                    base_passenger_fare NULLS LAST
       ) AS position,
       pickup_datetime, pulocationid, dolocationid, base_passenger_fare,
       count(*) OVER (PARTITION BY source_month) AS file_rows
FROM trips
QUALIFY position <= 10
