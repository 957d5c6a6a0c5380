SELECT * REPLACE (weather_condition_text::DOUBLE AS weather_condition_text, is_daylight::DOUBLE AS is_daylight)
FROM $select_model_columns
