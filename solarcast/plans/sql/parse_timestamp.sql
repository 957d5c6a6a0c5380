SELECT line_id, site_id,
       CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND fields[1] NOT LIKE '0000%'
            THEN try_cast(fields[1] AS TIMESTAMP) END AS ts
FROM $dump_fields
