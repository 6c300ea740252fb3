SELECT date, if(is_weekend, 'Weekend', 'Weekday') AS day_type FROM date_keys
