SELECT row_id, site_id, pv_power_w_avg, clipped_w * 0.25 / 1000 AS energy_kwh FROM $clip_negative
