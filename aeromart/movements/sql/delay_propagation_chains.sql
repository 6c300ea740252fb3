WITH legs AS (
    SELECT * FROM timed_flights
    WHERE tail_number IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY tail_number, planned_departure)
), linked AS (
    SELECT *, coalesce(lag(destination_airport) OVER rotation = origin_airport
                       AND lag(arrival_delay) OVER rotation >= 15 AND departure_delay >= 15
                       AND planned_departure - lag(planned_departure) OVER rotation <= 720, false) AS inherits
    FROM legs
    WINDOW rotation AS (PARTITION BY tail_number ORDER BY planned_departure)
), chained AS (
    SELECT *, count(*) FILTER (NOT inherits) OVER (PARTITION BY tail_number ORDER BY planned_departure) AS chain
    FROM linked
)
SELECT arg_min(line_no, planned_departure) AS first_line_no, arg_max(line_no, planned_departure) AS last_line_no,
       tail_number, count(*) AS legs, sum(departure_delay) FILTER (inherits)::BIGINT AS knock_on_minutes
FROM chained
GROUP BY tail_number, chain
HAVING count(*) > 1
