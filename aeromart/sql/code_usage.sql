-- Both lists with their keys and raw flights.
SELECT 'd_airlines' AS table_name, airline_id AS key, iata_code, airline AS name,
       (SELECT count(*) FROM flights f WHERE f.airline = a.iata_code) AS flights
FROM airline_keys a
UNION ALL
SELECT 'd_airports', airport_id, iata_code, airport,
       (SELECT count(*) FROM flights f WHERE f.origin_airport = a.iata_code)
FROM airport_keys a
