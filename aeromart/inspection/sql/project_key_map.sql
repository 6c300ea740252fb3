SELECT 'd_airlines' AS table_name, iata_code AS natural_key, airline_id AS key FROM airline_keys
UNION ALL SELECT 'd_airports', iata_code, airport_id FROM airport_keys
UNION ALL SELECT 'd_time', date::VARCHAR, time_id FROM date_keys
