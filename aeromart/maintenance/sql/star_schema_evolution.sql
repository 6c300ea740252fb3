WITH aircraft AS (
    SELECT tail_number, row_number() OVER (ORDER BY min(line_no))::INT AS aircraft_id
    FROM flights WHERE tail_number IS NOT NULL GROUP BY tail_number
)
SELECT flight_id, flight_date, arrival_delay, aircraft_id, tail_number, flight_number, scheduled_departure, scheduled_time
FROM loaded_flights LEFT JOIN aircraft USING (tail_number)
