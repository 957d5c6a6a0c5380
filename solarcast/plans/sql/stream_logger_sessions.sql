WITH marked AS (
    SELECT *, coalesce(written_at > lag(written_at) OVER logger + INTERVAL 30 MINUTE, true) AS opens
    FROM $measurements
    WINDOW logger AS (PARTITION BY site_id, inverter_id ORDER BY written_at)
)
SELECT site_id, inverter_id, min(written_at) AS first_written_at, max(written_at) AS last_written_at,
       count(*) AS n_readings,
       epoch(lead(min(written_at)) OVER (PARTITION BY site_id, inverter_id ORDER BY spell) - max(written_at))
           AS silence_after_s
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY site_id, inverter_id ORDER BY written_at) AS spell FROM marked)
GROUP BY site_id, inverter_id, spell
