SELECT (5 * floor(sun_elevation_deg / 5))::BIGINT AS elevation_band,
       least(10 * floor(weather_cloud_pct / 10), 90)::INT AS cloud_band,
       count(*) AS n_rows, count(DISTINCT past.site_id) AS n_sites,
       avg(pv_power_w_avg * 1000 / peak_w) AS mean_yield, stddev_pop(pv_power_w_avg * 1000 / peak_w) AS sd_yield
FROM $filter_history past JOIN inverters USING (inverter_id)
WHERE pv_power_w_avg IS NOT NULL AND sun_elevation_deg > 0 AND weather_cloud_pct BETWEEN 0 AND 100
  AND peak_w > 0
GROUP BY ALL
