SELECT * EXCLUDE (conversion_value, file_is_sound) REPLACE (spend::DOUBLE AS spend) FROM csv_records
