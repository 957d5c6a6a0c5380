SELECT site_id, feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM $feature_values JOIN $split_chronological USING (row_id, site_id)
WHERE split = 'Train'
GROUP BY site_id, feature
