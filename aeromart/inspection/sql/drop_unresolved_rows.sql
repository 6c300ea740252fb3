SELECT line_no, time_id, airline_id, origin_airport_id, destination_airport_id,
       departure_delay, arrival_delay, air_time, distance, cancelled, diverted
FROM keyed_flights
WHERE measured AND complete AND listed
