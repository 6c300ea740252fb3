SELECT line_no, origin_airport, origin_airport_id FROM keyed_flights WHERE measured
