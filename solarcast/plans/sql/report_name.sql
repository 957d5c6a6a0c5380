SELECT site_id, report_date, 'Prediction_' || report_date AS report_name FROM issued_forecasts
UNION
SELECT site_id, report_date, 'Utfall_' || report_date FROM $select_report_columns
