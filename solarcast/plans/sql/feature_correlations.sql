SELECT site_id, feature, count(x) AS n_rows,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT pv_power_w_avg) FILTER (x IS NOT NULL) > 1
            THEN corr(x, pv_power_w_avg) END AS correlation
FROM (SELECT * FROM $featured_rows WHERE ts < $as_of AND sun_elevation_deg > 0 AND pv_power_w_avg IS NOT NULL)
UNPIVOT INCLUDE NULLS (x FOR feature IN (
    weather_cloud_pct, weather_condition_text, sun_azimuth_sin, sun_azimuth_cos, sun_elevation_deg,
    is_daylight, weather_temperature, weather_precip_mm, weather_pressure_hpa
))
GROUP BY site_id, feature
