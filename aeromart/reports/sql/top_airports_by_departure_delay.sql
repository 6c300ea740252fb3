SELECT label AS airport_name, flights AS total_flights, mean AS average_departure_delay
FROM report_means
WHERE report = 'airports'
QUALIFY flights > least(50000, sum(flights) OVER () / 100)
ORDER BY mean DESC, label
LIMIT 10
