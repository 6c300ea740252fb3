SELECT date, year, month, day FROM date_keys
