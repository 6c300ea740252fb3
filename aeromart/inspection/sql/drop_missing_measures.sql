SELECT line_no, flight_date, airline, origin_airport, destination_airport,
       departure_delay, arrival_delay, air_time, distance, cancelled, diverted
FROM keyed_flights
WHERE measured
