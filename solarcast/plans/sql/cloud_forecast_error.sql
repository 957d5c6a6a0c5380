WITH hours AS (
    SELECT site_id, hour_ts,
           last(weather_cloud_pct ORDER BY fetched_at, weather_id) FILTER (fetched_at < hour_ts::DATE)
           - last(weather_cloud_pct ORDER BY fetched_at, weather_id) FILTER (fetched_at >= hour_ts) AS miss
    FROM weather_hourly
    WHERE weather_cloud_pct IS NOT NULL
    GROUP BY site_id, hour_ts
)
SELECT site_id, hour_ts::DATE AS weather_date, count(*) AS n_hours, avg(miss) AS bias, avg(abs(miss)) AS mae,
       max(abs(miss)) AS max_abs_error, first(hour_ts ORDER BY abs(miss) DESC, hour_ts) AS worst_hour_ts
FROM hours
WHERE miss IS NOT NULL
GROUP BY ALL
