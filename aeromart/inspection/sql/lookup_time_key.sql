SELECT line_no, flight_date, time_id FROM keyed_flights WHERE measured
