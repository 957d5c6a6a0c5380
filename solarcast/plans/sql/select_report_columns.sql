SELECT row_id, site_id, inverter_id, ts, pv_power_w_avg, weather_temperature, weather_cloud_pct,
       weather_precip_mm, weather_pressure_hpa, weather_condition_text, sun_azimuth_sin, sun_azimuth_cos,
       sun_elevation_deg, is_daylight, ts::DATE AS report_date
FROM $featured_rows
WHERE ts::TIME < TIME '23:59:00'
