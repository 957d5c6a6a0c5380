WITH checks AS (
    SELECT row_id, v.site_id,
           ts IS NULL AS null_ts,
           epoch_us(ts) % 900000000 <> 0 AS off_grid_ts,
           weather_cloud_pct + weather_condition_text + sun_azimuth_deg + sun_elevation_deg
               + is_daylight IS NULL AS null_feature,
           pv_power_w_avg IS NULL AND ts < $as_of AS null_past_power,
           weather_cloud_pct NOT BETWEEN 0 AND 100 AS cloud_range,
           sun_azimuth_deg NOT BETWEEN 0 AND 360 AS azimuth_range,
           abs(sun_elevation_deg) > 90 AS elevation_range,
           is_daylight NOT IN (0, 1) AS daylight_flag,
           weather_precip_mm < 0 AS negative_precip,
           peak_w > 0 AND pv_power_w_avg > peak_w AS power_above_peak,
           v.site_id NOT IN (SELECT site_id FROM sites) AS unknown_site,
           i.site_id IS NULL AS unknown_inverter
    FROM solar_quarters v LEFT JOIN inverters i USING (inverter_id)
)
SELECT row_id, rule, site_id
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (row_id, site_id)) INTO NAME rule VALUE broken)
WHERE broken
