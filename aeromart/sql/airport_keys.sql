-- The airport list, keyed in file order. Coordinates are rounded from their decimal text.
SELECT (row_number() OVER (ORDER BY line_no))::INT AS airport_id, iata_code, airport, city, state, country,
       latitude::VARCHAR::DECIMAL(11, 8) AS latitude, longitude::VARCHAR::DECIMAL(11, 8) AS longitude
FROM airports
