SELECT * FROM solar_quarters WHERE ts < $as_of
