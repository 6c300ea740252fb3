SELECT origin_airport, year, month, count(*) AS flights,
       min(departure_delay) FILTER (place * 100 >= size * 50) AS p50,
       min(departure_delay) FILTER (place * 100 >= size * 90) AS p90,
       min(departure_delay) FILTER (place * 100 >= size * 99) AS p99
FROM (
    SELECT *, row_number() OVER (airport_month ORDER BY departure_delay) AS place, count(*) OVER airport_month AS size
    FROM loaded_flights
    WINDOW airport_month AS (PARTITION BY origin_airport, year, month)
)
GROUP BY origin_airport, year, month
