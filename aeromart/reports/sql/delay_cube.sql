SELECT grouping(airline_name, origin_state, is_weekend)::INT AS total_level, airline_name, origin_state, is_weekend,
       count(*) AS flights, count(*) FILTER (arrival_delay >= 15) AS late_flights,
       avg(departure_delay) AS average_departure_delay, avg(arrival_delay) AS average_arrival_delay
FROM loaded_flights
GROUP BY CUBE (airline_name, origin_state, is_weekend)
HAVING count(*) > 0
