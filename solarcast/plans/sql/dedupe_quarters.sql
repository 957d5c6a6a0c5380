SELECT *, count(*) OVER same AS copies,
       count(DISTINCT coalesce(pv_power_w_avg, 'inf')) OVER same > 1 AS conflicting
FROM solar_quarters
WHERE ts IS NOT NULL
WINDOW same AS (PARTITION BY site_id, inverter_id, ts)
QUALIFY row_id = max(row_id) OVER same
