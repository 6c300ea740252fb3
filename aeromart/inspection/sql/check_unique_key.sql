SELECT table_name, count(*) AS row_count, count(*) FILTER (copies > 1) AS violations
FROM (
    SELECT table_name, count(spelling) OVER (PARTITION BY table_name, lower(strip_accents(spelling))) AS copies
    FROM (
        SELECT 'd_airlines' AS table_name, iata_code AS spelling FROM airlines
        UNION ALL SELECT 'd_airports', iata_code FROM airports
        UNION ALL SELECT 'd_time', date::VARCHAR FROM date_keys
    )
)
GROUP BY table_name
