SELECT site_id, count(*) AS n_pairs, avg(miss * miss) AS mse FROM $forecast_pairs GROUP BY ALL
