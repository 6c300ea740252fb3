-- The airline list, keyed in file order.
SELECT (row_number() OVER (ORDER BY line_no))::INT AS airline_id, iata_code, airline FROM airlines
