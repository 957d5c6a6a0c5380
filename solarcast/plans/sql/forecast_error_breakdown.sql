SELECT ['condition_hour', 'condition', 'hour', 'total'][grouping(condition_code, hour_of_day) + 1] AS level,
       condition_code, hour_of_day, count(*) AS n_pairs, avg(miss) AS bias, avg(abs(miss)) AS mae
FROM (SELECT *, weather_condition_text AS condition_code, hour(ts)::INT AS hour_of_day FROM $forecast_pairs)
WHERE sun_elevation_deg > 0 AND condition_code IS NOT NULL
GROUP BY CUBE (condition_code, hour_of_day)
HAVING count(*) > 0
