SELECT * EXCLUDE (report_date), 'Utfall_' || report_date AS report_name
FROM $select_report_columns
WHERE report_date = $as_of
