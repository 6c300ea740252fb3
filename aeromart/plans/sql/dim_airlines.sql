SELECT * FROM airline_keys
