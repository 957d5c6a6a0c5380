WITH past AS (
    SELECT *, ts::DATE AS reading_date, epoch_us(ts) % 900000000 = 0 AS on_grid FROM $filter_history
), calendar AS (
    SELECT site_id, inverter_id, unnest(range(min(reading_date), $as_of, INTERVAL 1 DAY))::DATE AS reading_date
    FROM past
    GROUP BY site_id, inverter_id
)
SELECT site_id, inverter_id, reading_date, count(ts) AS n_rows, count(*) FILTER (NOT on_grid) AS off_grid_rows,
       96 - count(DISTINCT ts) FILTER (on_grid) AS missing_quarters,
       count(ts) - count(DISTINCT ts) AS repeated_rows, count(ts) - count(pv_power_w_avg) AS null_power_rows
FROM calendar LEFT JOIN past USING (site_id, inverter_id, reading_date)
GROUP BY site_id, inverter_id, reading_date
