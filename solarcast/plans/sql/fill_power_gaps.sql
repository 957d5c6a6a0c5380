WITH points AS (
    SELECT site_id, inverter_id, ts, last(pv_power_w_avg ORDER BY row_id) AS watts
    FROM $filter_history
    WHERE pv_power_w_avg IS NOT NULL
    GROUP BY ALL
)
SELECT row_id, n.site_id, n.inverter_id, n.ts,
       CASE WHEN a.ts = n.ts THEN 'same_time'
            WHEN sun_elevation_deg <= 0 THEN 'night'
            WHEN b.ts <= a.ts + INTERVAL 2 HOUR THEN 'interpolated'
            ELSE 'unfilled' END AS method,
       CASE method WHEN 'same_time' THEN a.watts
                   WHEN 'night' THEN 0
                   WHEN 'interpolated'
                   THEN a.watts + (b.watts - a.watts) * epoch(n.ts - a.ts) / epoch(b.ts - a.ts) END AS filled_w
FROM (SELECT * FROM $filter_history WHERE pv_power_w_avg IS NULL) n
ASOF LEFT JOIN points a ON a.site_id = n.site_id AND a.inverter_id = n.inverter_id AND a.ts <= n.ts
ASOF LEFT JOIN points b ON b.site_id = n.site_id AND b.inverter_id = n.inverter_id AND b.ts >= n.ts
