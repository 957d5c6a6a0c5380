WITH dark AS (
    SELECT *, lag(ts) OVER (PARTITION BY site_id, inverter_id ORDER BY ts)
                  IS DISTINCT FROM ts - INTERVAL 15 MINUTE AS opens
    FROM $dedupe_quarters
    WHERE ts < $as_of AND sun_elevation_deg > 5 AND pv_power_w_avg <= 0
)
SELECT site_id, inverter_id, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTE AS end_ts,
       count(*) AS n_quarters, avg(weather_cloud_pct) AS mean_cloud_pct
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY site_id, inverter_id ORDER BY ts) AS run FROM dark)
GROUP BY site_id, inverter_id, run
HAVING count(*) >= 4
