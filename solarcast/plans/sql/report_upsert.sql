SELECT entry_id, site_id, inverter_id, 'Prediction_' || report_date AS report_name, written_at, ts, issued_w
FROM issued_forecasts
QUALIFY written_at = max(written_at) OVER (PARTITION BY site_id, report_date)
