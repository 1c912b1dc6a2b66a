SELECT download_id, fetched_at, http_status,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'bad_status'
            WHEN coalesce(body, '') = '' THEN 'empty_body'
            WHEN replace(regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n')[1],
                         '"', '') <> 'LocationID,Borough,Zone,zone_note'
                THEN 'wrong_header' END AS reason
FROM lookup_downloads
WHERE reason IS NOT NULL
