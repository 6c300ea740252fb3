-- The distinct legacy facts, with the date or code of each id that has exactly one.
WITH dates AS (
    SELECT time_id, min(date) AS date FROM legacy_time GROUP BY 1 HAVING count(DISTINCT date) = 1
), carriers AS (
    SELECT airline_id, min(iata_code) AS code FROM legacy_airlines GROUP BY 1 HAVING count(DISTINCT iata_code) = 1
), places AS (
    SELECT airport_id, min(iata_code) AS code FROM legacy_airports GROUP BY 1 HAVING count(DISTINCT iata_code) = 1
)
SELECT f.*, t.date AS flight_date, a.code AS airline, o.code AS origin_airport, d.code AS destination_airport
FROM (SELECT DISTINCT * FROM legacy_flights) f
LEFT JOIN dates t ON t.time_id = f.time_id
LEFT JOIN carriers a ON a.airline_id = f.airline_id
LEFT JOIN places o ON o.airport_id = f.origin_airport_id
LEFT JOIN places d ON d.airport_id = f.destination_airport_id
