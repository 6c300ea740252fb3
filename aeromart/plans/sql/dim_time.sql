SELECT * FROM date_keys
