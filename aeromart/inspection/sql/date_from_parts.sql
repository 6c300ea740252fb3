SELECT line_no, flight_date FROM dated_flights
