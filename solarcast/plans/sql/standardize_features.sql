SELECT row_id, site_id, split = 'Train' AS is_train,
       min(z) FILTER (feature = 'weather_cloud_pct') AS z_cloud,
       min(z) FILTER (feature = 'weather_condition_text') AS z_condition,
       min(z) FILTER (feature = 'sun_azimuth_sin') AS z_azimuth_sin,
       min(z) FILTER (feature = 'sun_azimuth_cos') AS z_azimuth_cos,
       min(z) FILTER (feature = 'sun_elevation_deg') AS z_elevation,
       min(z) FILTER (feature = 'is_daylight') AS z_daylight
FROM (
    SELECT row_id, site_id, split, feature, (x - mean) / scale AS z
    FROM $feature_values
    JOIN $split_chronological USING (row_id, site_id)
    JOIN $standardize USING (site_id, feature)
)
GROUP BY ALL
