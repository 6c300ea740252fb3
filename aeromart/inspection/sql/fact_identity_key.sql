SELECT line_no, flight_id FROM loaded_flights
