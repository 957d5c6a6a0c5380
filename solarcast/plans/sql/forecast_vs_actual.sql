SELECT site_id, ts::DATE AS forecast_date, count(*) AS n_pairs, avg(miss) AS bias, avg(abs(miss)) AS mae,
       avg(miss * miss) AS mse,
       CASE WHEN n_pairs < 2 THEN NULL
            WHEN min(power) = max(power) THEN (mae = 0)::DOUBLE
            ELSE 1 - mse / var_pop(power) END AS r2,
       sum(greatest(issued_w, 0) / 4000) AS forecast_kwh, sum(greatest(power, 0) / 4000) AS measured_kwh
FROM $forecast_pairs
GROUP BY site_id, forecast_date
