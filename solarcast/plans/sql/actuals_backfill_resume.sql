SELECT site_id, 'Utfall_' || report_date AS report_name, count(*) AS n_rows,
       count(pv_power_w_avg) AS measured_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       sum(greatest(pv_power_w_avg, 0) / 4000) AS energy_kwh
FROM $select_report_columns
WHERE report_date < $as_of
GROUP BY ALL
