WITH cells AS (
    SELECT 'd_airlines' AS table_name, * FROM (
        UNPIVOT (SELECT {kind: typeof(first(COLUMNS(*))), filled: count(COLUMNS(*))} FROM airline_keys) ON COLUMNS(*)
    )
    UNION ALL SELECT 'd_airports', * FROM (
        UNPIVOT (SELECT {kind: typeof(first(COLUMNS(*))), filled: count(COLUMNS(*))} FROM airport_keys) ON COLUMNS(*)
    )
    UNION ALL SELECT 'd_time', * FROM (
        UNPIVOT (SELECT {kind: typeof(first(COLUMNS(*))), filled: count(COLUMNS(*))} FROM date_keys) ON COLUMNS(*)
    )
    UNION ALL SELECT 'f_flights', * FROM (
        UNPIVOT (
            SELECT {kind: typeof(first(COLUMNS(*))), filled: count(COLUMNS(*))}
            FROM (
                SELECT flight_id, time_id, airline_id, origin_airport_id, destination_airport_id, departure_delay,
                       arrival_delay, air_time::FLOAT AS air_time, distance, cancelled, diverted,
                       'flights' AS source, line_no, false AS corrected, 1::BIGINT AS write_no, year, month
                FROM loaded_flights
            )
        ) ON COLUMNS(*)
    )
)
SELECT table_name, name AS column_name,
       CASE value.kind WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(value.kind) END AS column_type,
       value.filled
FROM cells
