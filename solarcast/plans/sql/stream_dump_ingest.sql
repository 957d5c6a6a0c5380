SELECT site_id, file_name, count(*) AS n_lines,
       count(*) FILTER (status = 'ok') AS ok_lines,
       count(*) FILTER (status IN ('blank', 'header')) AS skipped_lines,
       count(*) FILTER (status LIKE 'bad%') AS rejected_lines,
       min(ts) AS first_ts, max(ts) AS last_ts,
       coalesce(sum(greatest(pv_power_w_avg, 0) / 4000) FILTER (status = 'ok'), 0) AS energy_kwh
FROM $ingest_dump_lines JOIN dump_lines USING (line_id, site_id)
GROUP BY ALL
