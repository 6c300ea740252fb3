-- The rows of each table after a first load.
SELECT 'd_airlines' AS table_name, count(*) AS row_count FROM airlines
UNION ALL SELECT 'd_airports', count(*) FROM airports
UNION ALL SELECT 'd_time', count(*) FROM date_keys
UNION ALL SELECT 'f_flights', count(*) FROM loaded_flights
