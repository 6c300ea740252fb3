WITH newcomers AS (
    SELECT iata_code, min(changed_at) AS known_at FROM valid_changes ANTI JOIN airports USING (iata_code) GROUP BY 1
)
SELECT (SELECT count(*) FROM loaded_flights) + row_number() OVER (ORDER BY line_no) AS flight_id,
       line_no, flight_date, origin_airport, destination_airport, trunc(arrival_delay)::INT AS arrival_delay,
       greatest(o.known_at, d.known_at) AS loadable_at
FROM keyed_flights
LEFT JOIN newcomers o ON o.iata_code = origin_airport
LEFT JOIN newcomers d ON d.iata_code = destination_airport
WHERE measured AND complete AND NOT listed AND airline_id IS NOT NULL
  AND (origin_airport_id IS NOT NULL OR o.known_at IS NOT NULL)
  AND (destination_airport_id IS NOT NULL OR d.known_at IS NOT NULL)
