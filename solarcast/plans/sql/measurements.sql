SELECT DISTINCT * FROM quarter_readings WHERE pv_power_w_avg IS NOT NULL AND written_at >= ts
