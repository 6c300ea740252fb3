WITH counts AS (
    SELECT 'legacy_airlines' AS table_name, ['airline_id', 'iata_code', 'airline'] AS names,
           [count(airline_id), count(iata_code), count(airline)] AS filled, count(*) AS row_count
    FROM legacy_airlines
    UNION ALL
    SELECT 'legacy_airports', ['airport_id', 'iata_code', 'airport'],
           [count(airport_id), count(iata_code), count(airport)], count(*)
    FROM legacy_airports
    UNION ALL
    SELECT 'legacy_time', ['time_id', 'date'], [count(time_id), count(date)], count(*) FROM legacy_time
    UNION ALL
    SELECT 'legacy_flights', ['flight_id', 'time_id', 'airline_id', 'origin_airport_id', 'destination_airport_id'],
           [count(flight_id), count(time_id), count(airline_id), count(origin_airport_id),
            count(destination_airport_id)], count(*)
    FROM legacy_flights
)
SELECT table_name, unnest(names) AS column_name, row_count - unnest(filled) AS null_count, row_count FROM counts
