SELECT site_id, ts::DATE AS forecast_date, battery_kwh, sum(energy_kwh) AS forecast_kwh,
       min(ts) FILTER (so_far >= battery_kwh - 1e-9) AS full_ts,
       greatest(forecast_kwh - battery_kwh, 0) AS surplus_kwh
FROM (
    SELECT *, sum(energy_kwh) OVER (PARTITION BY site_id, ts::DATE ORDER BY ts) AS so_far
    FROM $forecast_energy JOIN sites USING (site_id)
    WHERE battery_kwh > 0
)
GROUP BY site_id, forecast_date, battery_kwh
