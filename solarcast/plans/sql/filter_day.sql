SELECT * FROM solar_quarters WHERE ts::DATE = $as_of
