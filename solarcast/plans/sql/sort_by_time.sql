SELECT row_id, site_id, ts,
       row_number() OVER (PARTITION BY site_id ORDER BY ts NULLS LAST, row_id) - 1 AS position
FROM solar_quarters
