SELECT site_id, count(*) AS n_pairs, avg(abs(miss)) AS mae FROM $forecast_pairs GROUP BY ALL
