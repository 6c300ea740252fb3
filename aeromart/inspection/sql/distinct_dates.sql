SELECT DISTINCT flight_date FROM dated_flights
