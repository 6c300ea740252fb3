WITH bad_days AS (
    SELECT origin_airport, flight_date,
           flight_date - (row_number() OVER (PARTITION BY origin_airport ORDER BY flight_date))::INT AS run
    FROM loaded_flights
    GROUP BY origin_airport, flight_date
    HAVING avg(departure_delay) >= 15
)
SELECT origin_airport, min(flight_date) AS first_date, max(flight_date) AS last_date,
       count(DISTINCT flight_date)::INT AS days, count(*) AS flights, avg(departure_delay) AS average_departure_delay
FROM bad_days JOIN loaded_flights USING (origin_airport, flight_date)
GROUP BY origin_airport, run
HAVING count(DISTINCT flight_date) >= 2
