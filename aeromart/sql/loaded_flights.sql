-- The flights that become facts, numbered in line order and with delays in whole minutes.
SELECT row_number() OVER (ORDER BY line_no) AS flight_id,
       * REPLACE (trunc(departure_delay)::INT AS departure_delay, trunc(arrival_delay)::INT AS arrival_delay)
FROM keyed_flights
WHERE measured AND complete AND listed
