WITH states AS (
    SELECT iata_code, airport, city, state, changed_at
    FROM (SELECT * FROM valid_changes UNION ALL BY NAME SELECT * FROM airports)
    QUALIFY row_number() OVER (PARTITION BY iata_code, changed_at ORDER BY change_id DESC) = 1
), versions AS (
    SELECT * FROM states
    QUALIFY (airport, city, state) IS DISTINCT FROM
            lag((airport, city, state)) OVER (PARTITION BY iata_code ORDER BY changed_at NULLS FIRST)
)
SELECT iata_code, (row_number() OVER in_time)::INT AS version, airport, city, state, changed_at AS valid_from,
       lead(changed_at) OVER in_time AS valid_to, lead(changed_at) OVER in_time IS NULL AS is_current
FROM versions
WINDOW in_time AS (PARTITION BY iata_code ORDER BY changed_at NULLS FIRST)
