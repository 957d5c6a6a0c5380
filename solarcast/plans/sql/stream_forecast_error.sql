SELECT site_id, ts::DATE AS forecast_date, count(*) AS n_pairs, max(ts) AS last_ts,
       avg(abs(issued_w - pv_power_w_avg)) AS mae, sum(greatest(issued_w, 0) / 4000) AS forecast_kwh,
       sum(greatest(pv_power_w_avg, 0) / 4000) AS measured_kwh
FROM $current_measurements JOIN $current_forecasts USING (site_id, inverter_id, ts)
WHERE issued_w IS NOT NULL
GROUP BY ALL
