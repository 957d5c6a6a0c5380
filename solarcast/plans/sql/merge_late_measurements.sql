SELECT site_id, inverter_id, ts, row_id, coalesce(m.pv_power_w_avg, v.pv_power_w_avg) AS pv_power_w_avg,
       v.pv_power_w_avg AS old_power_w,
       CASE WHEN row_id IS NULL THEN 'inserted'
            WHEN reading_id IS NULL OR m.pv_power_w_avg = v.pv_power_w_avg THEN 'kept'
            ELSE 'updated' END AS action
FROM solar_quarters v FULL JOIN $current_measurements m USING (site_id, inverter_id, ts)
