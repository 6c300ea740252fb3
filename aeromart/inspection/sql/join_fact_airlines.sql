SELECT line_no, airline_name, arrival_delay FROM loaded_flights
