WITH days AS (
    SELECT price_area, ts::DATE AS energy_date, past.site_id, inverter_id,
           sum(greatest(pv_power_w_avg, 0) * 0.25 / peak_w) AS yield_kwh_per_kw
    FROM $dedupe_quarters past JOIN sites USING (site_id) JOIN inverters USING (inverter_id)
    WHERE ts < $as_of AND pv_power_w_avg IS NOT NULL AND peak_w > 0 AND price_area IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 90
)
SELECT *, (row_number() OVER (area ORDER BY round(yield_kwh_per_kw, 9), site_id, inverter_id))::INT AS rank,
       count(*) OVER area AS n_inverters, median(yield_kwh_per_kw) OVER area AS median_yield
FROM days
WINDOW area AS (PARTITION BY price_area, energy_date)
QUALIFY rank <= 3
