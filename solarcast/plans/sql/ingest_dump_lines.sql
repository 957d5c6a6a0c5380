WITH numbered AS (
    SELECT *, list_transform(fields, lambda field, place: CASE
        WHEN regexp_full_match(field, if(place IN (7, 10), '-?\d{1,9}', '-?\d+([.,]\d+)?([eE][+-]?\d+)?'))
        THEN try_cast(replace(field, ',', '.') AS DOUBLE) END) AS numbers
    FROM $dump_fields JOIN $parse_timestamp USING (line_id, site_id)
), labelled AS (
    SELECT *, CASE
        WHEN fields = [''] THEN 'blank'
        WHEN fields[1] = 'ts' THEN 'header'
        WHEN len(fields) <> 11 THEN 'bad_field_count'
        WHEN list_bool_or([fields[i] <> '' AND isfinite(numbers[i]) IS NOT TRUE FOR i IN range(2, 12)])
            THEN 'bad_number'
        WHEN ts IS NULL THEN 'bad_timestamp'
        ELSE 'ok' END AS status
    FROM numbered
)
SELECT line_id, site_id, status, if(status = 'ok', ts, NULL) AS ts, v[2] AS pv_power_w_avg,
       v[3] AS weather_temperature, v[4] AS weather_cloud_pct, v[5] AS weather_precip_mm,
       v[6] AS weather_pressure_hpa, v[7]::INT AS weather_condition_text, v[8] AS sun_azimuth_deg,
       v[9] AS sun_elevation_deg, v[10]::INT AS is_daylight, v[11] AS price_sek_kwh
FROM (SELECT *, if(status IN ('ok', 'bad_timestamp'), numbers, NULL) AS v FROM labelled)
