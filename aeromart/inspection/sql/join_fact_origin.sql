SELECT line_no, origin_name AS airport_name, departure_delay FROM loaded_flights
