WITH bodies AS (
    SELECT download_id, regexp_split_to_array(body, '\r?\n') AS lines
    FROM lookup_downloads
    WHERE http_status = 200
), numbered AS (
    SELECT download_id, unnest(lines) AS line, unnest(range(1, len(lines) + 1)) AS line_no,
           '("(?:[^"]|"")*"|[^",]*)' AS field
    FROM bodies
    WHERE replace(regexp_replace(lines[1], '^\x{FEFF}', ''), '"', '')
          = 'LocationID,Borough,Zone,zone_note'
), split AS (
    SELECT download_id, line_no,
           regexp_full_match(line, concat_ws(',', field, field, field, field)) AS well_formed,
           CASE WHEN well_formed THEN regexp_extract_all(line || ',', field || ',', 1) END AS raw
    FROM numbered
    WHERE line_no > 1 AND line <> ''
), unquoted AS (
    SELECT *, [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '') FOR f IN raw]
           AS texts
    FROM split
)
SELECT download_id, line_no, well_formed,
       CASE WHEN regexp_full_match(texts[1], '[0-9]{1,18}') THEN texts[1]::BIGINT END AS locationid,
       texts[2] AS borough, texts[3] AS zone_name, texts[4] AS zone_note,
       coalesce(list_has_any(texts, (SELECT list(token) FROM tokens)), false) AS has_token
FROM unquoted
