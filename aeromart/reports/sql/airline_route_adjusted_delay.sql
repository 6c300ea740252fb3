WITH benchmarks AS (
    SELECT s.airline, origin_airport, destination_airport, avg(rival.arrival_delay) AS benchmark
    FROM (SELECT DISTINCT airline, origin_airport, destination_airport FROM loaded_flights) s
    JOIN loaded_flights rival USING (origin_airport, destination_airport)
    WHERE rival.airline <> s.airline
    GROUP BY ALL
)
SELECT airline, count(*) AS compared_flights, count(DISTINCT (origin_airport, destination_airport)) AS shared_routes,
       avg(arrival_delay) AS average_delay, avg(benchmark) AS benchmark_delay,
       average_delay - benchmark_delay AS excess_delay
FROM loaded_flights JOIN benchmarks USING (airline, origin_airport, destination_airport)
GROUP BY airline
