SELECT row_id, site_id, ts, position, split FROM $split_rows
