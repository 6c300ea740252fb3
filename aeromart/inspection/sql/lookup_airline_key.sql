SELECT line_no, airline, airline_id FROM keyed_flights WHERE measured
