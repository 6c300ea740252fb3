SELECT origin_airport, destination_airport, count(*) AS estimated_flights, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM flights
WHERE origin_airport IS NOT NULL AND destination_airport IS NOT NULL
GROUP BY origin_airport, destination_airport
QUALIFY estimated_flights >= total_rows * 0.002::DOUBLE
