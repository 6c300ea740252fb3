SELECT airline, count(*) AS flights, (row_number() OVER (ORDER BY count(*) DESC, airline))::INT AS place
FROM flights
WHERE airline IS NOT NULL
GROUP BY airline
