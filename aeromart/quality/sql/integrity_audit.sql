SELECT count(*) AS total_rows,
       count(*) - count(origin_airport_id) AS unknown_origin,
       count(*) - count(destination_airport_id) AS unknown_destination,
       count(*) - count(origin_airport_id + destination_airport_id) AS unknown_either
FROM keyed_flights
