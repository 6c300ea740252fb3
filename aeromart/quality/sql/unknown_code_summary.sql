WITH mentions AS (
    SELECT flight_date, unnest(['airline', 'origin_airport', 'destination_airport']) AS column_name,
           unnest([airline, origin_airport, destination_airport]) AS code
    FROM dated_flights
), lists AS (
    SELECT 'airline' AS column_name, iata_code FROM airlines
    UNION ALL SELECT unnest(['origin_airport', 'destination_airport']), iata_code FROM airports
)
SELECT m.column_name, code,
       CASE WHEN s.iata_code IS NOT NULL THEN 'spelling'
            WHEN regexp_full_match(code, '[0-9]+') THEN 'numeric'
            ELSE 'unlisted' END AS kind,
       s.iata_code AS suggested_code, count(*) AS row_count,
       min(flight_date) AS first_date, max(flight_date) AS last_date
FROM mentions m
ANTI JOIN lists l ON l.column_name = m.column_name AND l.iata_code = m.code
LEFT JOIN lists s ON s.column_name = m.column_name AND s.iata_code = upper(trim(m.code, ' '))
WHERE code IS NOT NULL
GROUP BY ALL
