SELECT d.origin_airport, d.flight_date,
       count(*) FILTER (f.flight_date = d.flight_date) AS flights,
       avg(departure_delay) FILTER (f.flight_date = d.flight_date) AS average_delay,
       count(*) AS flights_7d, avg(departure_delay) AS average_delay_7d
FROM (SELECT DISTINCT origin_airport, flight_date FROM loaded_flights) d
JOIN loaded_flights f
    ON f.origin_airport = d.origin_airport AND f.flight_date BETWEEN d.flight_date - 6 AND d.flight_date
GROUP BY d.origin_airport, d.flight_date
