WITH ranges AS (
    SELECT site_id, feature, min(x) AS train_min, max(x) AS train_max, avg(x) AS train_mean
    FROM $feature_values JOIN $split_chronological USING (row_id, site_id)
    WHERE split = 'Train'
    GROUP BY ALL
)
SELECT ranges.*, count(x) AS tomorrow_rows, avg(x) AS tomorrow_mean,
       count(*) FILTER (x < train_min - 1e-9) AS rows_below,
       count(*) FILTER (x > train_max + 1e-9) AS rows_above
FROM ranges LEFT JOIN (SELECT * FROM $feature_values WHERE ts::DATE = $as_of + 1) USING (site_id, feature)
GROUP BY ALL
