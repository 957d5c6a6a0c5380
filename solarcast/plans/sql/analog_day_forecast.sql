WITH hours AS (
    SELECT site_id, ts::DATE AS day, hour(ts) AS clock_hour, last(weather_cloud_pct ORDER BY row_id) AS cloud
    FROM solar_quarters
    WHERE weather_cloud_pct IS NOT NULL AND hour(ts) BETWEEN 6 AND 17
    GROUP BY ALL
), distances AS (
    SELECT site_id, past.day AS energy_date, sqrt(sum(pow(past.cloud - wanted.cloud, 2))) AS distance
    FROM hours past JOIN hours wanted USING (site_id, clock_hour)
    WHERE past.day < $as_of AND wanted.day = $as_of + 1
    GROUP BY ALL
    HAVING count(*) = 12
)
SELECT *, avg(energy_kwh) OVER (PARTITION BY site_id) AS estimate_kwh
FROM (
    SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY distance, energy_date DESC))::INT AS rank,
           energy_date AS analog_date, distance, energy_kwh
    FROM distances JOIN $energy_daily USING (site_id, energy_date)
    WHERE measured_rows = n_rows
)
WHERE rank <= 3
