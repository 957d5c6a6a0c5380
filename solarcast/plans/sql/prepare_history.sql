SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY ts, row_id) - 1 AS position,
       row_number() OVER (PARTITION BY site_id ORDER BY ts DESC, row_id DESC) <= 96 AS in_tail,
       pv_power_w_avg + weather_cloud_pct + weather_condition_text + sun_azimuth_sin + sun_elevation_deg
           + is_daylight IS NOT NULL AS complete
FROM $select_model_columns
WHERE ts < $as_of
