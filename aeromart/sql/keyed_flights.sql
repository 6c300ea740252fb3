-- Every raw flight with its keys, null where a code is unknown, and which filters it passes.
SELECT f.*, t.time_id, t.is_weekend, a.airline_id, a.airline AS airline_name,
       o.airport_id AS origin_airport_id, o.airport AS origin_name, o.state AS origin_state,
       d.airport_id AS destination_airport_id, d.airport AS destination_name, d.state AS destination_state,
       departure_delay IS NOT NULL AND arrival_delay IS NOT NULL AND air_time IS NOT NULL AS measured,
       distance IS NOT NULL AND cancelled IS NOT NULL AND diverted IS NOT NULL AS complete,
       a.airline_id IS NOT NULL AND o.airport_id IS NOT NULL AND d.airport_id IS NOT NULL AS listed
FROM dated_flights f
JOIN date_keys t ON t.date = f.flight_date
LEFT JOIN airline_keys a ON a.iata_code = f.airline
LEFT JOIN airport_keys o ON o.iata_code = f.origin_airport
LEFT JOIN airport_keys d ON d.iata_code = f.destination_airport
