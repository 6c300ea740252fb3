SELECT line_no, flight_date, airline, origin_airport, destination_airport,
       origin_airport_id IS NULL AS origin_unknown, destination_airport_id IS NULL AS destination_unknown
FROM keyed_flights
WHERE origin_airport_id IS NULL OR destination_airport_id IS NULL
