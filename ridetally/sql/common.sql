WITH valid AS (
    SELECT * FROM trips
    WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
      AND base_passenger_fare > 0 AND NOT isnan(base_passenger_fare)
), priced AS (
    SELECT * FROM valid WHERE isfinite(base_passenger_fare)
), tokens AS (
    -- The texts that stand for a missing value.
    SELECT unnest([
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ]) AS token
), labels AS (
    SELECT * FROM zones
    WHERE locationid IS NOT NULL AND borough IS NOT NULL AND zone_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY line_no) = 1
), strict_labels AS (
    SELECT * FROM zones
    WHERE locationid IS NOT NULL
      AND borough NOT IN (SELECT token FROM tokens)
      AND zone_name NOT IN (SELECT token FROM tokens)
      AND zone_note NOT IN (SELECT token FROM tokens)
    QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY line_no) = 1
), labelled AS (
    SELECT valid.*,
           pickup.borough AS pickup_borough, pickup.zone_name AS pickup_zone,
           dropoff.borough AS dropoff_borough, dropoff.zone_name AS dropoff_zone
    FROM valid
    LEFT JOIN labels pickup ON pickup.locationid = pulocationid
    LEFT JOIN labels dropoff ON dropoff.locationid = dolocationid
), raw_labelled AS (
    SELECT base_passenger_fare, pickup.borough AS pickup_borough, pickup.zone_name AS pickup_zone
    FROM valid
    LEFT JOIN zones pickup ON pickup.locationid = pulocationid
    LEFT JOIN zones dropoff ON dropoff.locationid = dolocationid
)
