SELECT site_id, date_trunc('hour', ts) AS hour_ts, count(*) AS n_quarters,
       sum(greatest(pv_power_w_avg, 0) / 4000) AS energy_kwh
FROM $current_measurements
GROUP BY ALL
