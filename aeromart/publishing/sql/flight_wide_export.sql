SELECT flight_id, flight_date, year, month, is_weekend, airline_name, origin_name, origin_state,
       destination_name, destination_state, departure_delay, arrival_delay
FROM loaded_flights
