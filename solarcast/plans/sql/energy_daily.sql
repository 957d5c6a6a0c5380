SELECT site_id, ts::DATE AS energy_date, count(*) AS n_rows, count(pv_power_w_avg) AS measured_rows,
       sum(greatest(pv_power_w_avg, 0) / 4000) AS energy_kwh, max(pv_power_w_avg) AS max_power_w,
       ts::DATE < $as_of AS finished
FROM solar_quarters
WHERE ts IS NOT NULL
GROUP BY ALL
