SELECT date, is_weekend FROM date_keys
