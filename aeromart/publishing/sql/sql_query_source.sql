SELECT flight_date AS date, count(*) AS flights, count(*) FILTER (arrival_delay >= 15) AS late_arrivals
FROM loaded_flights
GROUP BY ALL
