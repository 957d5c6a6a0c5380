WITH spans AS (
    SELECT days.site_id, forecast_date, miss, ts::DATE >= forecast_date - 2 AS recent
    FROM (SELECT DISTINCT site_id, ts::DATE AS forecast_date FROM $forecast_pairs) days
    JOIN $forecast_pairs p ON p.site_id = days.site_id AND ts::DATE BETWEEN forecast_date - 9 AND forecast_date
)
SELECT site_id, forecast_date, count(*) FILTER (recent) AS recent_pairs,
       count(*) FILTER (NOT recent) AS earlier_pairs,
       avg(abs(miss)) FILTER (recent) AS recent_mae, avg(abs(miss)) FILTER (NOT recent) AS earlier_mae,
       recent_pairs >= 96 AND earlier_pairs >= 96 AND recent_mae > 2 * earlier_mae + 1e-9 AS drifted
FROM spans
GROUP BY site_id, forecast_date
