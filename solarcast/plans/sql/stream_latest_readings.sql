SELECT *, pv_power_w_avg IS NOT NULL AND written_at >= ts AS measured
FROM quarter_readings
WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, inverter_id, ts ORDER BY written_at DESC, reading_id DESC) = 1
