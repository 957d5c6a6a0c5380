SELECT weather_id, site_id, hour_ts, symbol, code AS weather_condition_text,
       CASE WHEN symbol IS NULL THEN 'missing' WHEN code IS NULL THEN 'unknown' ELSE 'known' END AS status
FROM (SELECT *, nullif(lower(trim(condition_symbol, ' ')), '') AS symbol FROM weather_hourly)
LEFT JOIN condition_codes USING (symbol)
