SELECT reading_id, m.site_id, inverter_id, ts, pv_power_w_avg, weather_id, weather_cloud_pct, weather_temperature
FROM $measurements m
LEFT JOIN weather_hourly w
       ON w.site_id = m.site_id AND hour_ts = date_trunc('hour', ts) AND fetched_at <= written_at
QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY fetched_at DESC, weather_id DESC) = 1
