SELECT line_no, destination_airport, destination_airport_id FROM keyed_flights WHERE measured
