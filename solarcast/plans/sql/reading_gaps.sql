SELECT *, date_diff('minute', gap_start, gap_end) // 15 AS missing_quarters
FROM (
    SELECT *, lag(gap_end) OVER (PARTITION BY site_id, inverter_id ORDER BY gap_end)
                  + INTERVAL 15 MINUTE AS gap_start
    FROM (
        SELECT DISTINCT site_id, inverter_id, time_bucket(INTERVAL 15 MINUTE, ts) AS gap_end
        FROM $filter_history
        WHERE pv_power_w_avg IS NOT NULL
    )
)
WHERE gap_start < gap_end
