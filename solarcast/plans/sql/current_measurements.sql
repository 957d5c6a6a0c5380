SELECT * FROM $measurements
QUALIFY row_number() OVER (PARTITION BY site_id, inverter_id, ts ORDER BY written_at DESC, reading_id DESC) = 1
