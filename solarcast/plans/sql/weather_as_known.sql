WITH fetches AS (
    SELECT *, fetched_at > hour_ts::DATE - INTERVAL 9 HOUR AS late FROM weather_hourly WHERE hour_ts IS NOT NULL
), known AS (
    SELECT * EXCLUDE (late) FROM fetches WHERE NOT late
    QUALIFY row_number() OVER (PARTITION BY site_id, hour_ts ORDER BY fetched_at DESC, weather_id DESC) = 1
)
SELECT *
FROM (SELECT site_id, hour_ts, count(*) FILTER (late) AS later_fetches FROM fetches GROUP BY ALL)
LEFT JOIN known USING (site_id, hour_ts)
