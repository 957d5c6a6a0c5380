WITH hours AS (
    SELECT $as_of + 1 + INTERVAL (number) HOUR AS hour_ts FROM range(24) numbers(number)
), cloud AS (
    SELECT site_id, hour_ts, last(weather_cloud_pct ORDER BY fetched_at, weather_id) AS weather_cloud_pct
    FROM weather_hourly JOIN hours USING (hour_ts)
    WHERE weather_cloud_pct IS NOT NULL
    GROUP BY ALL
), located AS (
    SELECT site_id, radians(latitude) AS north, radians(longitude) AS east
    FROM sites
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), donors AS (
    SELECT * FROM located WHERE site_id IN (SELECT site_id FROM cloud GROUP BY ALL HAVING count(*) = 24)
), nearest AS (
    SELECT s.site_id, d.site_id AS donor_site_id,
           2 * 6371 * asin(least(1, sqrt(pow(sin((d.north - s.north) / 2), 2)
               + cos(s.north) * cos(d.north) * pow(sin((d.east - s.east) / 2), 2)))) AS distance_km
    FROM located s JOIN donors d ON d.north BETWEEN s.north - 0.02 AND s.north + 0.02
    WHERE distance_km <= 100
    QUALIFY row_number() OVER (PARTITION BY s.site_id ORDER BY round(distance_km, 6), d.site_id) = 1
)
SELECT wanted.site_id, wanted.hour_ts, donor_site_id, distance_km, lent.weather_cloud_pct
FROM (SELECT site_id, unnest((SELECT list(hour_ts) FROM hours)) AS hour_ts FROM located) wanted
ANTI JOIN cloud USING (site_id, hour_ts)
LEFT JOIN nearest USING (site_id)
LEFT JOIN cloud lent ON lent.site_id = donor_site_id AND lent.hour_ts = wanted.hour_ts
