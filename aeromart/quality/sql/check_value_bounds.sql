SELECT table_name, unnest(names) AS column_name, unnest(counts) AS violations
FROM (
    SELECT 'legacy_airlines' AS table_name, ['iata_code', 'airline'] AS names,
           [count(*) FILTER (length(iata_code) > 3), count(*) FILTER (length(airline) > 255)] AS counts
    FROM legacy_airlines
    UNION ALL
    SELECT 'legacy_airports', ['iata_code', 'airport', 'city', 'state', 'country', 'latitude', 'longitude'],
           [count(*) FILTER (length(iata_code) > 3), count(*) FILTER (length(airport) > 255),
            count(*) FILTER (length(city) > 100), count(*) FILTER (length(state) > 2),
            count(*) FILTER (length(country) > 3), count(*) FILTER (round(abs(latitude), 8) >= 1000),
            count(*) FILTER (round(abs(longitude), 8) >= 1000)]
    FROM legacy_airports
    UNION ALL
    SELECT 'legacy_flights', ['departure_delay', 'arrival_delay', 'distance', 'cancelled', 'diverted'],
           [count(departure_delay) - count(try_cast(departure_delay AS INT)),
            count(arrival_delay) - count(try_cast(arrival_delay AS INT)),
            count(distance) - count(try_cast(distance AS INT)),
            count(cancelled) - count(try_cast(cancelled AS TINYINT)),
            count(diverted) - count(try_cast(diverted AS TINYINT))]
    FROM legacy_flights
)
