SELECT site_id, count(*) AS n_rows,
       count(*) FILTER (is_daylight = 1 AND sun_elevation_deg <= 0) AS flag_only_rows,
       count(*) FILTER (is_daylight = 0 AND sun_elevation_deg > 0) AS sun_only_rows,
       (flag_only_rows + sun_only_rows) / n_rows AS disagree_share,
       sum(if(sun_elevation_deg <= 0, greatest(pv_power_w_avg, 0) / 4000, 0)) AS masked_kwh
FROM $filter_history
WHERE sun_elevation_deg IS NOT NULL AND is_daylight IN (0, 1)
GROUP BY site_id
