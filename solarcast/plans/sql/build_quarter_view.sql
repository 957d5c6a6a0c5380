WITH weather AS (
    SELECT w.*, t.weather_condition_text
    FROM weather_hourly w JOIN $translate_condition_symbols t USING (weather_id)
    QUALIFY row_number() OVER (PARTITION BY w.site_id, w.hour_ts ORDER BY fetched_at DESC, weather_id DESC) = 1
), sun AS (
    SELECT * FROM sun_hourly QUALIFY sun_id = max(sun_id) OVER (PARTITION BY site_id, hour_ts)
)
SELECT site_id, inverter_id, ts, pv_power_w_avg, weather_temperature, weather_cloud_pct, weather_precip_mm,
       weather_pressure_hpa, weather_condition_text, sun_azimuth_deg, sun_elevation_deg, is_daylight,
       price_sek_kwh
FROM (SELECT *, date_trunc('hour', ts) AS hour_ts FROM $stream_latest_readings)
LEFT JOIN weather USING (site_id, hour_ts)
LEFT JOIN sun USING (site_id, hour_ts)
LEFT JOIN sites USING (site_id)
LEFT JOIN $current_prices USING (price_area, ts)
