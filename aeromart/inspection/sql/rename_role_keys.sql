SELECT line_no, origin_airport_id, destination_airport_id FROM keyed_flights WHERE measured
