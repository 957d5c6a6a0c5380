SELECT site_id, ts, sum(greatest(issued_w, 0) / 4000) AS energy_kwh FROM $current_forecasts GROUP BY ALL
