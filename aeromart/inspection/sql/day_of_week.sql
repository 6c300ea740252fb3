SELECT date, day_of_week FROM date_keys
