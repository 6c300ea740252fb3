SELECT min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       flight_date, airline, flight_number, origin_airport, scheduled_departure, count(*) AS copies,
       count(DISTINCT (
           destination_airport, tail_number, scheduled_time, departure_delay, arrival_delay, air_time, distance,
           diverted, cancelled, cancellation_reason, air_system_delay, security_delay, airline_delay,
           late_aircraft_delay, weather_delay
       )) AS versions
FROM dated_flights
WHERE airline || origin_airport IS NOT NULL AND flight_number IS NOT NULL AND scheduled_departure IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
