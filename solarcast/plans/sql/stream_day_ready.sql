WITH hours AS (
    SELECT site_id, hour_ts::DATE AS weather_date, hour(hour_ts), min(fetched_at) AS arrived_at
    FROM weather_hourly
    WHERE hour_ts IS NOT NULL AND weather_cloud_pct IS NOT NULL
    GROUP BY ALL
)
SELECT site_id, weather_date, count(*)::INT AS n_hours, if(n_hours = 24, max(arrived_at), NULL) AS ready_at,
       coalesce(ready_at <= weather_date - INTERVAL 9 HOUR, false) AS on_time
FROM hours
GROUP BY site_id, weather_date
