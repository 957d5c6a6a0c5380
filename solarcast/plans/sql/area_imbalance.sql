WITH quarters AS (
    SELECT price_area, ts, sum(abs(kwh)) AS gross, sum(kwh) AS net
    FROM (SELECT *, (greatest(power, 0) - greatest(issued_w, 0)) / 4000 AS kwh FROM $forecast_pairs)
    GROUP BY ALL
)
SELECT price_area, ts::DATE AS forecast_date, sum(gross) AS gross_kwh, sum(abs(net)) AS net_kwh,
       coalesce(sum(net * price_sek_kwh), 0) AS value_sek,
       count(*) FILTER (price_sek_kwh IS NULL) AS unpriced_quarters
FROM quarters LEFT JOIN $current_prices USING (price_area, ts)
GROUP BY ALL
