SELECT * FROM solar_quarters
