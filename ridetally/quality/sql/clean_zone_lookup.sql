SELECT z.line_no, z.locationid,
       CASE WHEN z.locationid IS NULL OR z.borough IS NULL OR z.zone_name IS NULL THEN 'incomplete'
            WHEN z.line_no = kept.line_no THEN 'kept'
            WHEN z.borough = kept.borough AND z.zone_name = kept.zone_name THEN 'repeat'
            ELSE 'conflict' END AS verdict,
       CASE WHEN z.locationid IS NULL
                 OR coalesce(z.borough, '') IN (SELECT token FROM tokens)
                 OR coalesce(z.zone_name, '') IN (SELECT token FROM tokens)
                 OR coalesce(z.zone_note, '') IN (SELECT token FROM tokens) THEN 'incomplete'
            WHEN z.line_no = flawless.line_no THEN 'kept'
            WHEN z.borough = flawless.borough AND z.zone_name = flawless.zone_name THEN 'repeat'
            ELSE 'conflict' END AS strict_verdict
FROM zones z
LEFT JOIN labels kept ON kept.locationid = z.locationid
LEFT JOIN strict_labels flawless ON flawless.locationid = z.locationid
