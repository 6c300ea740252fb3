SELECT scheduled_departure // 100 AS departure_hour, count(*) AS flights,
       avg(departure_delay) FILTER (dayname(flight_date) = 'Monday') AS monday,
       avg(departure_delay) FILTER (dayname(flight_date) = 'Tuesday') AS tuesday,
       avg(departure_delay) FILTER (dayname(flight_date) = 'Wednesday') AS wednesday,
       avg(departure_delay) FILTER (dayname(flight_date) = 'Thursday') AS thursday,
       avg(departure_delay) FILTER (dayname(flight_date) = 'Friday') AS friday,
       avg(departure_delay) FILTER (dayname(flight_date) = 'Saturday') AS saturday,
       avg(departure_delay) FILTER (dayname(flight_date) = 'Sunday') AS sunday
FROM timed_flights
GROUP BY 1
