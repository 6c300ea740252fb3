-- The facts that have a planned departure, with their times in minutes since 1970.
SELECT *, (flight_date - DATE '1970-01-01') * 1440 AS midnight,
       midnight + scheduled_departure // 100 * 60 + scheduled_departure % 100 AS planned_departure,
       planned_departure + departure_delay AS actual_departure,
       planned_departure + scheduled_time AS planned_arrival,
       planned_arrival + arrival_delay AS actual_arrival
FROM loaded_flights
WHERE scheduled_departure IS NOT NULL
