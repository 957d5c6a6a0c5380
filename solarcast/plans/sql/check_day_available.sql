SELECT site_id, count(row_id) AS total_rows,
       count(*) FILTER (ts < $as_of) AS history_rows,
       count(*) FILTER (ts::DATE = $as_of) AS today_rows,
       count(*) FILTER (ts::DATE = $as_of + 1) AS tomorrow_rows,
       count(row_id) FILTER (ts IS NULL) AS undated_rows,
       count(DISTINCT ts) FILTER (ts::DATE = $as_of + 1) AS tomorrow_times,
       max(ts) AS last_ts, tomorrow_rows > 0 AS available
FROM solar_quarters FULL JOIN sites USING (site_id)
GROUP BY site_id
