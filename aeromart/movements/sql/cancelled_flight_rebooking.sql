WITH used AS (
    SELECT *, (flight_date - DATE '1970-01-01') * 1440 + scheduled_departure // 100 * 60 + scheduled_departure % 100 AS leaves,
           leaves + scheduled_time + trunc(arrival_delay)::BIGINT AS landed
    FROM keyed_flights WHERE listed AND scheduled_departure IS NOT NULL AND scheduled_time IS NOT NULL
)
SELECT c.line_no, c.flight_date, c.airline, c.origin_airport, c.destination_airport,
       s.line_no AS substitute_line_no, s.landed - c.leaves - c.scheduled_time AS delay_minutes
FROM (FROM used WHERE cancelled = 1) c
LEFT JOIN (FROM used WHERE cancelled = 0 AND diverted = 0 AND landed IS NOT NULL) s
    ON s.origin_airport = c.origin_airport AND s.destination_airport = c.destination_airport
    AND s.leaves + trunc(s.departure_delay) >= c.leaves
QUALIFY row_number() OVER (PARTITION BY c.line_no ORDER BY s.landed, s.line_no) = 1
