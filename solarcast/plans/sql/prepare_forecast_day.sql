SELECT * FROM $featured_rows WHERE ts::DATE = $as_of + 1
