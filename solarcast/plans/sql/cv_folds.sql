WITH train AS (
    SELECT * FROM $split_rows WHERE split = 'Train'
), folds AS (
    SELECT site_id, fold::INT AS fold, m - (5 - fold) * (m // 6) AS fit_rows, m // 6 AS score_rows
    FROM (SELECT site_id, count(*) AS m, unnest(range(5)) AS fold FROM train GROUP BY site_id)
    WHERE m >= 6
)
SELECT f.*, fitted.ts AS fit_last_ts, head.row_id AS score_first_row_id, tail.row_id AS score_last_row_id,
       head.ts AS score_first_ts, tail.ts AS score_last_ts
FROM folds f
JOIN train fitted ON fitted.site_id = f.site_id AND fitted.position = fit_rows - 1
JOIN train head ON head.site_id = f.site_id AND head.position = fit_rows
JOIN train tail ON tail.site_id = f.site_id AND tail.position = fit_rows + score_rows - 1
