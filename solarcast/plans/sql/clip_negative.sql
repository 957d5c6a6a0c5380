SELECT row_id, site_id, pv_power_w_avg, if(pv_power_w_avg < 0, 0, pv_power_w_avg) AS clipped_w
FROM solar_quarters
