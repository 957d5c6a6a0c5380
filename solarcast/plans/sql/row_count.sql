SELECT site_id, count(*) AS n_rows FROM solar_quarters GROUP BY ALL
