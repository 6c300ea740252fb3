SELECT DISTINCT flight_date FROM dated_flights ORDER BY flight_date
