SELECT * FROM clean_conversions
