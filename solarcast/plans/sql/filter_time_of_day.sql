SELECT * FROM solar_quarters WHERE ts::TIME < TIME '23:59:00'
