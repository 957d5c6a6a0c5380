SELECT site_id, count(*) AS n_pairs,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(power) = max(power) THEN (max(abs(miss)) = 0)::DOUBLE
            ELSE 1 - avg(miss * miss) / var_pop(power) END AS r2
FROM $forecast_pairs
GROUP BY site_id
