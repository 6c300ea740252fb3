WITH RECURSIVE routes AS (
    SELECT DISTINCT origin_airport, destination_airport FROM loaded_flights
), reach (start, finish) AS (
    SELECT iata_code, iata_code FROM airports
    UNION
    SELECT start, destination_airport FROM reach JOIN routes ON origin_airport = finish
)
SELECT there.start AS iata_code, min(there.finish) AS component, count(*) AS component_size
FROM reach there JOIN reach back ON back.start = there.finish AND back.finish = there.start
GROUP BY there.start
