SELECT row_id, site_id, report_name, ts,
       format('{:,.2f}', round(
           COLUMNS(* EXCLUDE (row_id, site_id, inverter_id, report_name, ts))::VARCHAR::DECIMAL(38, 20), 2
       )::DOUBLE)
FROM $actuals_report
