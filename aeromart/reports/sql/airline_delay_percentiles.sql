SELECT airline, count(*) AS flights,
       min(arrival_delay) FILTER (place * 100 >= size * 50) AS p50,
       min(arrival_delay) FILTER (place * 100 >= size * 90) AS p90,
       min(arrival_delay) FILTER (place * 100 >= size * 99) AS p99,
       max(arrival_delay) AS max_delay
FROM (
    SELECT airline, arrival_delay, row_number() OVER (PARTITION BY airline ORDER BY arrival_delay) AS place,
           count(*) OVER (PARTITION BY airline) AS size
    FROM loaded_flights
)
GROUP BY airline
