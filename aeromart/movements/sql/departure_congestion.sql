-- Each departure is offered to the two clock hours in which a flight that sees it can be due.
WITH offered AS (
    SELECT *, actual_departure // 60 + unnest([0, 1]) AS due_hour FROM timed_flights
)
SELECT f.line_no, f.origin_airport, count(r.line_no) AS recent_departures,
       avg(r.departure_delay) AS recent_average_delay
FROM timed_flights f
LEFT JOIN offered r
    ON r.origin_airport = f.origin_airport AND r.due_hour = f.planned_departure // 60 AND r.line_no <> f.line_no
   AND r.actual_departure >= f.planned_departure - 60 AND r.actual_departure < f.planned_departure
GROUP BY ALL
