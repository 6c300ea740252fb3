SELECT flight_id AS legacy_flight_id, flight_date, a.airline_id, o.airport_id AS origin_airport_id,
       d.airport_id AS destination_airport_id, departure_delay, arrival_delay
FROM resolved_legacy f
JOIN airline_keys a ON a.iata_code = f.airline
JOIN airport_keys o ON o.iata_code = f.origin_airport
JOIN airport_keys d ON d.iata_code = f.destination_airport
WHERE flight_date IS NOT NULL
