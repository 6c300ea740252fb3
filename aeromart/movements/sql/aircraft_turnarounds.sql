WITH legs AS (
    SELECT * FROM timed_flights
    WHERE tail_number IS NOT NULL AND scheduled_time IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY tail_number, planned_departure)
)
SELECT line_no, tail_number, lag(line_no) OVER rotation AS previous_line_no,
       lag(arrival_delay) OVER rotation AS inbound_delay,
       planned_departure - lag(planned_arrival) OVER rotation AS planned_ground_minutes,
       actual_departure - lag(actual_arrival) OVER rotation AS actual_ground_minutes,
       origin_airport = lag(destination_airport) OVER rotation AS same_airport
FROM legs
WINDOW rotation AS (PARTITION BY tail_number ORDER BY planned_departure)
QUALIFY previous_line_no IS NOT NULL
