SELECT airline, count(*) FILTER (listed) AS kept_flights, count(*) FILTER (NOT listed) AS dropped_flights,
       avg(trunc(arrival_delay)) FILTER (listed) AS kept_delay,
       avg(trunc(arrival_delay)) FILTER (NOT listed) AS dropped_delay,
       avg(trunc(arrival_delay)) AS overall_delay,
       kept_delay - overall_delay AS bias
FROM keyed_flights
WHERE measured AND complete AND airline_id IS NOT NULL
GROUP BY airline
