WITH routes AS (
    SELECT origin_airport, destination_airport, origin_name, destination_name, count(*) AS n,
           sum(arrival_delay) AS total, (sign(total) * ((abs(total) * 20000 + n) // (2 * n)))::DOUBLE / 10000 AS mean
    FROM loaded_flights
    GROUP BY 1, 2, 3, 4
    HAVING count(*) >= 20
)
SELECT origin_airport, destination_airport, origin_name, destination_name,
       (row_number() OVER (PARTITION BY origin_airport ORDER BY mean DESC, destination_airport))::INT AS place,
       n AS flights, mean AS average_arrival_delay
FROM routes
QUALIFY place <= 3
