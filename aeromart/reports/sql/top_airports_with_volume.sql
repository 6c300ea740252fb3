SELECT name AS airport_name, n AS total_flights,
       (sign(total) * ((abs(total) * 20000 + n) // (2 * n)))::DOUBLE / 10000 AS average_departure_delay
FROM (
    SELECT min(origin_name) AS name, count(*) AS n, sum(departure_delay) AS total
    FROM loaded_flights
    GROUP BY lower(strip_accents(origin_name))
)
QUALIFY n > least(50000, sum(n) OVER () / 100)
ORDER BY 3 DESC, 1
LIMIT 10
