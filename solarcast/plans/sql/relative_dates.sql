SELECT site_id, ts::DATE AS day, strftime(ts, '%Y-%m-%d') AS day_text, (ts::DATE - $as_of)::INT AS days_ahead,
       CASE ts::DATE - $as_of WHEN -1 THEN 'yesterday' WHEN 0 THEN 'today' WHEN 1 THEN 'tomorrow' END AS label,
       count(*) AS n_rows
FROM solar_quarters
WHERE ts IS NOT NULL
GROUP BY ALL
