SELECT (row_number() OVER (ORDER BY count(*) DESC, airline))::INT AS place, airline
FROM flights
WHERE airline IS NOT NULL
GROUP BY airline
