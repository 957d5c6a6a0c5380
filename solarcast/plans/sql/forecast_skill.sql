SELECT p.site_id, count(*) AS n_pairs, avg(abs(miss)) AS forecast_mae,
       avg(abs(pv_power_w_avg - power)) AS naive_mae, 1 - forecast_mae / nullif(naive_mae, 0) AS skill
FROM $forecast_pairs p
JOIN $dedupe_quarters naive
  ON naive.site_id = p.site_id AND naive.inverter_id = p.inverter_id AND naive.ts = p.ts - INTERVAL 2 DAY
WHERE pv_power_w_avg IS NOT NULL
GROUP BY p.site_id
