-- Each arrival is offered to the three clock hours in which its connections can leave.
WITH inbound AS (
    SELECT *, planned_arrival // 60 + unnest([0, 1, 2]) AS onward_hour FROM timed_flights
)
SELECT o.origin_airport AS airport, o.airline, count(*) AS connections,
       count(*) FILTER (o.actual_departure < i.actual_arrival + 30) AS missed, missed / connections AS missed_share
FROM inbound i
JOIN timed_flights o
    ON o.airline = i.airline AND o.origin_airport = i.destination_airport
   AND o.planned_departure // 60 = i.onward_hour AND o.line_no <> i.line_no
   AND o.planned_departure - i.planned_arrival BETWEEN 30 AND 120
WHERE o.scheduled_time IS NOT NULL
GROUP BY o.origin_airport, o.airline
