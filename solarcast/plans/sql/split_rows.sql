SELECT *, CASE WHEN position < floor(0.8 * n) THEN 'Train'
               WHEN position < floor(0.9 * n) THEN 'Validation'
               ELSE 'Test' END AS split
FROM (
    SELECT * REPLACE (row_number() OVER (PARTITION BY site_id ORDER BY ts, row_id) - 1 AS position),
           count(*) OVER (PARTITION BY site_id) AS n
    FROM $prepare_history
    WHERE complete AND NOT in_tail
)
