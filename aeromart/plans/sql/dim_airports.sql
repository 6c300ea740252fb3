SELECT * FROM airport_keys
