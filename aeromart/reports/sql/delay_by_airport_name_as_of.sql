SELECT origin_airport, airport_name, count(*) AS flights, min(flight_date) AS first_date,
       max(flight_date) AS last_date, avg(departure_delay) AS average_departure_delay
FROM (
    SELECT origin_airport, coalesce(c.airport, origin_name) AS airport_name, flight_date, departure_delay
    FROM loaded_flights f
    LEFT JOIN valid_changes c ON c.iata_code = f.origin_airport AND c.changed_at <= f.flight_date
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY changed_at DESC, change_id DESC) = 1
)
GROUP BY ALL
