SELECT year, month, airline, count(*) AS flights, avg(arrival_delay) AS average_arrival_delay,
       max(arrival_delay) AS max_arrival_delay, count(*) - coalesce(min(earlier), 0) AS flights_change
FROM corrected_flights
LEFT JOIN (SELECT year, month, airline, count(*) AS earlier FROM loaded_flights GROUP BY ALL)
    USING (year, month, airline)
GROUP BY ALL
