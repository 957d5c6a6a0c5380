UNPIVOT $cast_numeric
ON weather_cloud_pct, weather_condition_text, sun_azimuth_sin, sun_azimuth_cos, sun_elevation_deg, is_daylight
INTO NAME feature VALUE x
