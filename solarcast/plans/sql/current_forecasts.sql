SELECT site_id, inverter_id, ts, issued_w
FROM issued_forecasts
QUALIFY row_number() OVER (PARTITION BY site_id, inverter_id, ts ORDER BY entry_id DESC) = 1
