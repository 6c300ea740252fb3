SELECT table_name, min(spelling) AS key_value, count(*) AS row_count, count(DISTINCT spelling) AS spellings
FROM (
    SELECT 'legacy_airlines' AS table_name, iata_code AS spelling FROM legacy_airlines
    UNION ALL SELECT 'legacy_airports', iata_code FROM legacy_airports
    UNION ALL SELECT 'legacy_time', date::VARCHAR FROM legacy_time
)
WHERE spelling IS NOT NULL
GROUP BY table_name, lower(strip_accents(spelling))
HAVING count(*) > 1
