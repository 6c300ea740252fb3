SELECT coalesce(
           old.flight_id,
           (SELECT count(*) FROM loaded_flights) + row_number() OVER (PARTITION BY old.flight_id ORDER BY line_no)
       ) AS flight_id,
       line_no, c.flight_date, c.airline, c.origin_airport, c.destination_airport,
       c.departure_delay, c.arrival_delay, c.corrected
FROM corrected_flights c LEFT JOIN loaded_flights old USING (line_no)
