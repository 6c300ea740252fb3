SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'duplicate') AS violation, count(*) AS row_count
FROM (
    SELECT 'legacy_flights' AS table_name, flight_id AS key_value FROM legacy_flights
    UNION ALL SELECT 'legacy_airlines', airline_id FROM legacy_airlines
    UNION ALL SELECT 'legacy_airports', airport_id FROM legacy_airports
    UNION ALL SELECT 'legacy_time', time_id FROM legacy_time
)
GROUP BY table_name, key_value
HAVING count(*) > 1 OR key_value IS NULL
