WITH RECURSIVE hub AS (
    SELECT origin_airport AS code FROM loaded_flights GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), usable AS (
    SELECT flight_date, origin_airport, destination_airport,
           actual_departure - midnight AS leaves, (actual_arrival - midnight)::INT AS arrives
    FROM timed_flights
    WHERE actual_arrival > actual_departure
), journeys (flight_date, airport, arrival_minute, legs) AS (
    SELECT flight_date, destination_airport, arrives, 1 FROM usable JOIN hub ON code = origin_airport
    UNION
    SELECT u.flight_date, destination_airport, arrives, legs + 1
    FROM journeys j
    JOIN usable u ON u.flight_date = j.flight_date AND origin_airport = airport AND leaves >= arrival_minute + 30
)
SELECT * FROM journeys ANTI JOIN hub ON code = airport
QUALIFY row_number() OVER (PARTITION BY flight_date, airport ORDER BY arrival_minute, legs) = 1
