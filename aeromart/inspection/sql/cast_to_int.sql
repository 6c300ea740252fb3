SELECT line_no, departure_delay, arrival_delay FROM loaded_flights
