SELECT site_id, inverter_id, ts, issued_w, pv_power_w_avg AS power, issued_w - pv_power_w_avg AS miss,
       sun_elevation_deg, weather_condition_text, coalesce(price_area, 'unknown') AS price_area
FROM $current_forecasts JOIN $dedupe_quarters USING (site_id, inverter_id, ts) LEFT JOIN sites USING (site_id)
WHERE ts < $as_of AND miss IS NOT NULL
