SELECT year, quarter(flight_date)::INT AS quarter, airline_name,
       origin_state IS NOT DISTINCT FROM destination_state AS within_state, count(*) AS flights,
       avg(departure_delay) AS average_departure_delay, avg(arrival_delay) AS average_arrival_delay
FROM loaded_flights
GROUP BY ALL
