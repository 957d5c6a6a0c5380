SELECT ['area_week', 'area', 'week', 'total'][grouping(price_area, week_start) + 1] AS level,
       price_area, week_start, count(DISTINCT site_id) AS n_sites, count(*) AS n_rows, sum(kwh) AS energy_kwh
FROM (
    SELECT site_id, coalesce(price_area, 'unknown') AS price_area, date_trunc('week', ts)::DATE AS week_start,
           greatest(pv_power_w_avg, 0) / 4000 AS kwh
    FROM $filter_history LEFT JOIN sites USING (site_id)
    WHERE pv_power_w_avg IS NOT NULL
)
GROUP BY CUBE (price_area, week_start)
HAVING count(*) > 0
