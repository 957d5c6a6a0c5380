SELECT site_id, date_trunc('month', ts)::DATE AS month_start, sum(kwh) AS energy_kwh,
       sum(if(price_sek_kwh IS NULL, 0, kwh)) AS priced_kwh,
       sum(if(price_sek_kwh < 0, kwh, 0)) AS negative_price_kwh,
       coalesce(sum(kwh * price_sek_kwh), 0) AS value_sek,
       value_sek / nullif(priced_kwh, 0) AS captured_price
FROM (SELECT *, greatest(pv_power_w_avg, 0) / 4000 AS kwh FROM $filter_history)
WHERE pv_power_w_avg IS NOT NULL
GROUP BY site_id, month_start
