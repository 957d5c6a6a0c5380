SELECT row_id, site_id, ts, position FROM $prepare_history WHERE NOT in_tail
