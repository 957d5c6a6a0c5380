SELECT row_id, site_id, ts, weather_cloud_pct, weather_condition_text, sun_azimuth_sin, sun_azimuth_cos,
       sun_elevation_deg, is_daylight, pv_power_w_avg
FROM $featured_rows
