WITH marked AS (
    SELECT *, lag(ts) OVER (PARTITION BY price_area ORDER BY ts) IS DISTINCT FROM ts - INTERVAL 15 MINUTE AS opens
    FROM $current_prices
    WHERE price_sek_kwh < 0
), runs AS (
    SELECT price_area, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTE AS end_ts, count(*) AS n_quarters,
           min(price_sek_kwh) AS min_price
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY price_area ORDER BY ts) AS run FROM marked)
    GROUP BY price_area, run
)
SELECT runs.*, coalesce(sum(energy_kwh), 0) AS forecast_kwh,
       count(DISTINCT site_id) FILTER (energy_kwh > 0) AS n_sites
FROM runs
LEFT JOIN (SELECT * FROM $forecast_energy JOIN sites USING (site_id)) forecast
       ON forecast.price_area = runs.price_area AND ts >= start_ts AND ts < end_ts
GROUP BY ALL
