SELECT column_name, key_value, count(*) AS row_count
FROM (
    SELECT 'time_id' AS column_name, time_id AS key_value FROM legacy_flights ANTI JOIN legacy_time USING (time_id)
    UNION ALL
    SELECT 'airline_id', airline_id FROM legacy_flights ANTI JOIN legacy_airlines USING (airline_id)
    UNION ALL
    SELECT 'origin_airport_id', origin_airport_id
    FROM legacy_flights ANTI JOIN legacy_airports ON airport_id = origin_airport_id
    UNION ALL
    SELECT 'destination_airport_id', destination_airport_id
    FROM legacy_flights ANTI JOIN legacy_airports ON airport_id = destination_airport_id
)
WHERE key_value IS NOT NULL
GROUP BY ALL
