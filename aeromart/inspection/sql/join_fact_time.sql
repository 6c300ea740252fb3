SELECT line_no, time_id, is_weekend, arrival_delay FROM loaded_flights
