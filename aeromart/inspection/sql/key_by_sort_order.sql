SELECT date, time_id FROM date_keys
