SELECT site_id, ts, energy_kwh, price_sek_kwh,
       least(so_far, battery_kwh) - least(so_far - energy_kwh, battery_kwh) AS stored_kwh,
       energy_kwh - stored_kwh AS sold_kwh
FROM (
    SELECT *,
           sum(energy_kwh) OVER (PARTITION BY site_id, ts::DATE ORDER BY price_sek_kwh NULLS LAST, ts) AS so_far
    FROM $forecast_energy JOIN sites USING (site_id) LEFT JOIN $current_prices USING (price_area, ts)
    WHERE battery_kwh > 0 AND energy_kwh > 0
)
